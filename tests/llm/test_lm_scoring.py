import math
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closeline.llm import lm_scoring, queries, sharded_counts
from closeline.llm.arrays import lengths_to_offsets
from closeline.llm.lm_scoring import BYTE_CLASSES, ModelSettings, score_documents
from closeline.llm.varints import pack, unpack
from closeline.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def get_word_shape(word: bytes) -> tuple:
    return tuple(
        byte_class for byte_class in BYTE_CLASSES if re.search(byte_class, word)
    )


def compute_reference_scores(rows: list[tuple], settings: ModelSettings) -> list[tuple]:
    texts = [(text or "").encode().split() for _, text, _ in rows]
    doc_freq = Counter(word for words in texts for word in set(words))
    vocabulary = {
        word for word, count in doc_freq.items() if count >= settings.min_documents
    }
    vocab_size = len(vocabulary) + 2 ** len(BYTE_CLASSES) + 1
    ngrams_by_doc = []
    for words in texts:
        tokens = [
            word if word in vocabulary else get_word_shape(word) for word in words
        ] + ["end"] * bool(words)
        padded = ["start"] * settings.order + tokens
        positions = range(settings.order, len(padded))
        ngrams_by_doc.append(
            [
                [(tuple(padded[i - n : i]), padded[i]) for n in range(settings.order)]
                for i in positions
            ]
        )

    def count_ngrams(doc_ngrams: list) -> Counter:
        return Counter(
            key
            for token_ngrams in doc_ngrams
            for context, word in token_ngrams
            for key in ((context, word), (context,))
        )

    def compute_cross_entropy(doc_ngrams: list, counts: Counter) -> float:
        losses = []
        for token_ngrams in doc_ngrams:
            probability = 1 / vocab_size
            for context, word in token_ngrams:
                prior = settings.prior if context else vocab_size
                probability = (counts[context, word] + prior * probability) / (
                    counts[context,] + prior
                )
            losses.append(-math.log2(probability))
        return mean(losses)

    counts_by_doc = list(map(count_ngrams, ngrams_by_doc))
    background = sum(counts_by_doc, Counter())
    target = sum(
        (doc_counts for doc_counts, row in zip(counts_by_doc, rows) if row[2]),
        Counter(),
    )
    expected = []
    for (doc_id, _, is_target), words, doc_ngrams, doc_counts in zip(
        rows, texts, ngrams_by_doc, counts_by_doc
    ):
        losses = [None] * 3
        if doc_ngrams:
            losses = [
                compute_cross_entropy(
                    doc_ngrams, target - doc_counts if is_target else target
                ),
                compute_cross_entropy(doc_ngrams, background - doc_counts),
            ]
            losses.append(losses[0] - losses[1])
        expected.append(
            (
                doc_id,
                len(doc_ngrams),
                sum(word not in vocabulary for word in words),
                *losses,
            )
        )
    return expected


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_encoding_round_trips(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, lists)))
    assert [part.tolist() for part in unpack(pack(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


@pytest.mark.parametrize(
    "order, block_bytes, fan_out",
    [(1, 1 << 20, 100), (2, 2000, 100), (3, 2000, 3), (7, 1 << 20, 100)],
)
def test_scores_match_reference_implementation(
    spark, monkeypatch, order, block_bytes, fan_out
):
    monkeypatch.setattr(sharded_counts, "FAN_OUT", fan_out)
    rows = [
        *[(n, text, True) for n, text in enumerate(EDGE_CASE_TEXTS)],
        *[
            (
                10 + n,
                generate_text(n, 150, "ab" if n % 2 else "abc"),
                [False, True, None, True][n % 4],
            )
            for n in range(20)
        ],
        (50, generate_text(50, 20_000, "abc"), False),
        *[(60, "aa ab aa ab", True)] * 2,
        (None, "ab aa", False),
    ]
    settings = ModelSettings(order=order, prior=5)
    docs_df = with_clashing_columns(create_documents_df(spark, rows, ", good boolean"))
    scored_df = score_documents(docs_df, docs_df.filter("good"), settings, block_bytes)
    actual = scored_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert list(map(tuple, actual)) == [
        pytest.approx(row) for row in compute_reference_scores(rows, settings)
    ]


def test_request_rows_per_block_are_bounded_regardless_of_shard_count(
    spark, monkeypatch
):
    max_rows_per_block = {}
    original_count_lookup = lm_scoring.replies_to
    original_id_lookup = Vocabulary._replies

    def record_fan_out(kind: str, requests_df):
        max_rows_per_block.setdefault(
            kind, requests_df.groupBy("block").count().agg(F.max("count")).first()[0]
        )
        return requests_df

    monkeypatch.setattr(sharded_counts, "FAN_OUT", 16)
    monkeypatch.setattr(
        lm_scoring,
        "replies_to",
        lambda df, *args: original_count_lookup(record_fan_out("counts", df), *args),
    )
    monkeypatch.setattr(
        Vocabulary,
        "_replies",
        lambda self, df, *args: original_id_lookup(
            self, record_fan_out("ids", df), *args
        ),
    )
    rows = [(n, generate_text(n, 400, "abc"), n % 2 == 0) for n in range(40)]
    settings = ModelSettings(min_documents=8)
    docs_df = create_documents_df(spark, rows, ", good boolean")
    # This block size would require about 1,000 count shards and 80 vocabulary shards.
    actual = (
        score_documents(docs_df, docs_df.filter("good"), settings, block_bytes=64)
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(row) for row in compute_reference_scores(rows, settings)
    ]
    assert max_rows_per_block.keys() == {"counts", "ids"} and all(
        4 < n_rows <= 16 for n_rows in max_rows_per_block.values()
    )


@pytest.mark.parametrize(
    "rows, lengths", [([], []), ([(1, None), (2, " ")], [0, 0]), ([(1, "a b")], [3])]
)
def test_handles_missing_text_and_empty_target(spark, rows, lengths):
    assert [
        row.n_tokens
        for row in score_documents(
            create_documents_df(spark, rows), create_documents_df(spark, [])
        ).collect()
    ] == lengths


def test_vocabulary_uses_document_frequency_not_term_frequency(spark):
    docs_df = create_documents_df(spark, [(1, "a b c c c c"), (2, "a b c"), (3, "a b")])
    scored_df = score_documents(docs_df, docs_df, ModelSettings(min_documents=3))
    assert sorted(row.n_unknown for row in scored_df.collect()) == [0, 1, 4]


def test_counts_are_exact_for_over_a_million_distinct_words(spark):
    n_texts = 21
    length = 50_000
    settings = ModelSettings(min_documents=2)
    words_expr = (
        f"transform(sequence(1, {length}), n -> concat(id % {n_texts}, 'w', n))"
    )
    docs_df = spark.range(2 * n_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    scored_rows = score_documents(docs_df, docs_df, settings).collect()
    assert [row.n_unknown for row in scored_rows] == [0] * 2 * n_texts

    def compute_token_loss(count: int, context_count: int) -> float:
        unigram_probability = (count + 1) / (
            n_other_docs * (length + 1) + n_texts * length + 2 ** len(BYTE_CLASSES) + 1
        )
        return -math.log2(
            (1 + settings.prior * unigram_probability)
            / (context_count + settings.prior)
        )

    # A document's unigrams and bigrams recur only in its duplicate; start and end tokens occur in every document.
    n_other_docs = 2 * n_texts - 1
    expected = (
        compute_token_loss(1, n_other_docs)
        + (length - 1) * compute_token_loss(1, 1)
        + compute_token_loss(n_other_docs, 1)
    ) / (length + 1)
    assert [row.background_bits for row in scored_rows] == pytest.approx(
        [expected] * 2 * n_texts, rel=1e-9
    )


def test_low_quality_documents_score_worse_than_high_quality_non_target_documents(
    spark, data_dir
):
    dataset_dir = f"{data_dir}/sf0.01"
    labels_df = queries.table(spark, dataset_dir, "labels")
    scored_rows = (
        queries.cross_entropy_scores(spark, dataset_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    low_quality_scores = [row.score for row in scored_rows if row.quality == 0]
    high_quality_scores = [
        row.score for row in scored_rows if row.quality == 1 and row.toxic == 1
    ]
    assert (
        mean(
            low_quality > high_quality
            for low_quality in low_quality_scores
            for high_quality in high_quality_scores
        )
        > 0.95
    )
