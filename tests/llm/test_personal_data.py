"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from closeline.llm import queries
from closeline.llm.detectors import STANDARD_DETECTORS, Detector, find_mentions
from closeline.llm.personal_data import RedactionPolicy, sanitize
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_card_number(number: str) -> bool:
    luhn_checksum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(number[::-1])
    )
    return 16 <= len(number) <= 19 and luhn_checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda ip: max(map(int, ip.split("."))) <= 255,
        str,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda card: is_card_number(digits(card)),
        digits,
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 8 <= len(digits(phone)) <= 15,
        digits,
    ),
}


def find_reference_mentions(text: str | None) -> list[tuple]:
    return [
        (*match.span(), kind, f"{kind}:{normalize(match[0])}")
        for kind, (pattern, is_valid, normalize) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_reference_spans(
    texts: list[str | None], policy: RedactionPolicy = RedactionPolicy()
) -> dict[str | None, list[tuple]]:
    """Compute each text's (start, end, kind, replacement) spans by counting all entity-term co-occurrences."""

    def get_term_hierarchy(term: str) -> list[str]:
        return [term, *(f"{term[:n]}*" for n in (6, 3) if len(term) >= n)]

    words, mentions_by_text, doc_freq, support, nearby_pairs = (
        {},
        {},
        Counter(),
        Counter(),
        set(),
    )
    for text, n_copies in Counter(texts).items():
        mentions_by_text[text], context = find_reference_mentions(text), list(
            text or ""
        )
        for start, end, _, _ in mentions_by_text[text]:
            context[start:end] = " " * (end - start)
        words[text] = list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", "".join(context)))
        terms = {
            term for word in words[text] for term in get_term_hierarchy(word[0].lower())
        }
        entities = {entity for *_, entity in mentions_by_text[text]}
        pairs = [(entity, term) for entity in entities for term in terms]
        doc_freq.update(dict.fromkeys([*terms, *entities, *pairs], n_copies))
        support.update(pairs)
        for start, *_ in mentions_by_text[text]:
            next_word_index = sum(word.start() < start for word in words[text])
            window = words[text][
                max(next_word_index - policy.nearby_words, 0) : next_word_index
                + policy.nearby_words
            ]
            nearby_pairs |= {
                (entity, term)
                for entity in entities
                for word in window
                for term in get_term_hierarchy(word[0].lower())
            }

    def is_disclosure_risk(entity: str, term: str) -> bool:
        information_content = math.log(len(texts) / doc_freq[entity])
        pmi = math.log(
            len(texts) * doc_freq[entity, term] / (doc_freq[entity] * doc_freq[term])
        )
        is_linked = support[entity, term] > 1 or (entity, term) in nearby_pairs
        return is_linked and 0 < policy.max_disclosure * information_content <= pmi

    spans = defaultdict(list)
    for text, mentions in mentions_by_text.items():
        spans[text] = [
            (start, end, kind, f"[{kind}]") for start, end, kind, _ in mentions
        ]
        for word in words[text] if mentions else ():
            candidates = get_term_hierarchy(word[0].lower())
            safe_terms = [
                term
                for term in candidates
                if not any(is_disclosure_risk(entity, term) for *_, entity in mentions)
            ]
            if candidates[0] not in safe_terms:
                spans[text].append((*word.span(), "term", [*safe_terms, "[term]"][0]))
    return spans


def collect_sanitized_texts(
    spark, texts: list, policy: RedactionPolicy = RedactionPolicy()
) -> list:
    sanitized_df = sanitize(
        create_documents_df(spark, assign_doc_ids(texts)), policy
    ).orderBy("doc_id")
    return [row.sanitized_text for row in sanitized_df.collect()]


def test_detectors_match_reference_regexes_on_random_strings(spark):
    fragments = [
        *"0125.. -+@_(a🙂é\n",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        "+1 ",
        CARD_NUMBER,
        digits(CARD_NUMBER),
        "12345678",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 40 + "1.0.00.255",
        f"{CARD_NUMBER} 1",
    ]
    actual = (
        create_documents_df(spark, assign_doc_ids(texts))
        .select("text", find_mentions(F.col("text"), STANDARD_DETECTORS))
        .collect()
    )
    assert {text: list(map(tuple, spans)) for text, spans in actual} == {
        text: find_reference_mentions(text) for text in texts
    }
    assert {
        span.kind for _, spans in actual for span in spans
    } == REFERENCE_DETECTORS.keys()


def test_generalizes_or_redacts_quasi_identifiers(spark):
    texts = [
        "Qxville says who left: Ask Zurbriggen at ZZ@example.org today",
        "today zurbriggen left Qxville, says zz@example.org",
        "Xylophones left Zurich today, says Zuravlev at once@example.org",
        *[f"Ask of Zurich today, at {number}, says who left" for number in range(40)],
    ]
    assert collect_sanitized_texts(spark, texts) == [
        "[term] says who left: Ask zur* at [email] today",
        "today zur* left [term], says [email]",
        "Xylophones left Zurich today, says zur* at [email]",
        *texts[3:],
    ]


def test_policy_supports_custom_detectors_and_taxonomy(spark):
    def get_hypernyms(term):
        return F.when(
            term.isin("zidovex", "aspirol"),
            F.array(F.when(term == "zidovex", "antiviral"), F.lit("drug")),
        )

    policy = RedactionPolicy(
        [Detector("diagnosis", r"\bmorbus x\b")],
        max_disclosure=1,
        broader=get_hypernyms,
    )
    texts = [
        "takes zidovex for morbus x",
        "morbus x needs zidovex",
        "takes aspirol for colds",
        "needs rest",
    ]
    assert collect_sanitized_texts(spark, texts, policy) == [
        "takes drug for [diagnosis]",
        "[diagnosis] needs drug",
        *texts[2:],
    ]


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(max_disclosure=0.4, nearby_words=1)]
)
def test_spans_match_brute_force_reference(shuffling_spark, policy):
    rng = random.Random(2)
    entities = (
        ["help@example.org"] * 8
        + [f"10.0.0.{n}" for n in range(12)]
        + [CARD_NUMBER, f"+{CARD_NUMBER[:14]}", f"+1 {CARD_NUMBER}"]
    )

    def generate_document() -> str:
        sampled_entities = rng.sample(entities, rng.choice([0, 0, 1, 1, 2]))
        correlated_terms = [
            generate_text(entities.index(entity), 3).split()[rng.randrange(3)]
            for entity in sampled_entities
        ]
        words = [
            *sampled_entities,
            *correlated_terms,
            *(generate_text(rng.randrange(100, 160), 1, "abÉ") for _ in range(4)),
        ]
        return rng.choice([" ; ", "\n", "\ufffc"]).join(rng.sample(words, len(words)))

    texts = [generate_document() for _ in range(1500)] + [
        *EDGE_CASE_TEXTS,
        *[f"copied often {CARD_NUMBER} 1.2.3.4@example.org"] * 700,
    ]
    rows = [*assign_doc_ids(texts[:-2]), (None, texts[-1]), (None, texts[-1])]
    input_df = with_clashing_columns(
        create_documents_df(shuffling_spark, rows)
    ).selectExpr("*", "1 AS result", "2 AS digest")
    result_df = sanitize(input_df, policy)
    expected = compute_reference_spans(texts, policy)
    actual = result_df.collect()
    assert result_df.columns == [*input_df.columns, "sanitized_text"]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all([span[:4] for span in row.spans] == expected[row.text] for row in actual)
    assert all(row.sanitized_text == row.text for row in actual if not row.spans)
    assert sum(span.kind == "term" for row in actual for span in row.spans) > 500


def test_redaction_handles_overlapping_spans_and_special_characters(spark):
    texts = [
        "\ufeff🙂 1.2.3.4@example.org\ufeff, é",
        f"a.{CARD_NUMBER}.1.2.3 b",
        "\x00+41 44 668 18 00",
        None,
        "",
    ]
    masked = collect_sanitized_texts(spark, texts, RedactionPolicy(nearby_words=0))
    assert masked == [
        "\ufeff🙂 [ip][email]\ufeff, é",
        "a.[card].1.2.3 b",
        "\x00[phone]",
        None,
        "",
    ]


def test_long_character_runs_and_contact_lists_avoid_quadratic_runtime(spark):
    contact_list = " ".join(
        f"name{number} u{number}@example.org" for number in range(20_000)
    )
    pathological_texts = [
        "a" * 1_000_000 + " @",
        "7" * 1_000_000,
        "1 " * 200_000,
        "x@y" + ".z" * 200_000,
        "+1" + "(" * 500_000,
    ]
    result_df = sanitize(
        create_documents_df(
            spark,
            assign_doc_ids([contact_list, f"{contact_list} too", *pathological_texts]),
        )
    ).orderBy("doc_id")
    assert [size for (size,) in result_df.select(F.size("spans")).collect()] == [
        40_000,
        40_001,
        0,
        0,
        0,
        1,
        0,
    ]
    assert result_df.first().sanitized_text == " ".join(["[term] [email]"] * 20_000)


def test_handles_empty_input_and_preserves_terms_when_entity_is_in_every_document(
    spark,
):
    assert collect_sanitized_texts(spark, []) == []
    assert collect_sanitized_texts(spark, ["write to a@b.c", "do write to a@b.c"]) == [
        "write to [email]",
        "do write to [email]",
    ]


def test_query_matches_reference_and_uses_no_python_udfs(spark, data_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)

    rows = pq.read_table(f"{data_dir}/sf0.01/documents.parquet").to_pylist()
    spans = compute_reference_spans([row["text"] for row in rows])
    expected = {}
    for row in rows:
        mentions = find_reference_mentions(row["text"])
        counts = [
            sum(span[2] == kind for span in mentions) for kind in REFERENCE_DETECTORS
        ]
        expected[row["doc_id"]] = (
            *counts,
            sha256(format_spans(mentions).encode()).hexdigest(),
            format_spans(spans[row["text"]]),
        )
    result_df = queries.personal_data_spans(spark, f"{data_dir}/sf0.01")
    assert {row.doc_id: row[1:7] for row in result_df.collect()} == expected
    assert any("term" in spans for *_, spans in expected.values())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
