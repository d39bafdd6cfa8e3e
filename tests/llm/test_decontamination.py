import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closeline.llm import decontamination, queries
from closeline.llm.alignment import align
from closeline.llm.arrays import lengths_to_offsets
from closeline.llm.decontamination import drop_contaminated, find_leaks
from closeline.llm.hash_filter import HashFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.llm.sample_tables import connect_duckdb_documents

# Synthetic benchmark items, from which the tests derive deliberately edited copies.
BENCHMARK_ITEM = generate_text(1, 40)
BENCHMARK_WORDS = BENCHMARK_ITEM.split()
UNSPACED_BENCHMARK_ITEM = "次の数列の和を求めなさい"


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def compute_reference_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal_score = scores[i - 1, j - 1] + (
                2 if passage_word == item_word else -1
            )
            scores[i, j] = max(
                0, diagonal_score, scores[i - 1, j] - 1, scores[i, j - 1] - 1
            )
    return scores.max()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 3), min_size=1),
    st.lists(st.lists(st.integers(0, 3)), min_size=1, max_size=4),
)
def test_alignment_scores_match_smith_waterman_reference(item, passages):
    alignments = align(
        np.array(item),
        np.array(sum(passages, []), int),
        lengths_to_offsets(list(map(len, passages))),
    )
    for passage, score, start, end in zip(passages, *alignments):
        assert (
            score
            == compute_reference_score(item, passage)
            == compute_reference_score(item, passage[start:end])
        )
        assert score == 0 or score > compute_reference_score(
            item, passage[start + 1 : end]
        )


def test_flags_exact_and_edited_copies_but_not_clean_documents(either_spark):
    with_substitutions = " ".join(
        "other" if n % 5 == 3 else word for n, word in enumerate(BENCHMARK_WORDS)
    )
    with_insertions = " ".join(
        f"{word} indeed" if n % 8 == 3 else word
        for n, word in enumerate(BENCHMARK_WORDS)
    )
    rows = [
        (1, f"{generate_text(2, 100)} {BENCHMARK_ITEM} {generate_text(3, 100)}"),
        (2, "“" + "”,\n“".join(BENCHMARK_WORDS).upper()),
        (3, f"{generate_text(4, 10)} {with_substitutions}"),
        (4, with_insertions),
        (5, " ".join(BENCHMARK_WORDS[:20])),
        (6, " ".join(BENCHMARK_WORDS[:19])),
        (7, " ".join(reversed(BENCHMARK_WORDS))),
        (8, f"問題：{UNSPACED_BENCHMARK_ITEM}。"),
        (
            9,
            f"{' '.join(BENCHMARK_WORDS[:25])} {generate_text(5, 200_000)} {BENCHMARK_ITEM}",
        ),
        *[
            (10, BENCHMARK_ITEM),
            (10, BENCHMARK_ITEM),
            (10, generate_text(6, 50)),
            (None, BENCHMARK_ITEM),
        ],
        *assign_doc_ids(EDGE_CASE_TEXTS, 20),
    ]
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, UNSPACED_BENCHMARK_ITEM),
        (8, None),
        (9, ""),
        (11, "x"),
    ]
    docs_df = with_clashing_columns(create_documents_df(either_spark, rows))
    actual = (
        find_leaks(
            docs_df, with_clashing_columns(create_benchmark_df(either_spark, items))
        )
        .drop("text")
        .collect()
    )
    assert len(actual) == len(rows) and all(
        row.contaminated == bool(row.leaks) for row in actual
    )
    assert to_sorted_tuples(
        (row.doc_id, *leak) for row in actual for leak in row.leaks
    ) == to_sorted_tuples(
        [
            (1, 7, 1.0, 100, 140),
            (2, 7, 1.0, 0, 40),
            (3, 7, 56 / 80, 10, 50),
            (4, 7, 75 / 80, 0, 45),
            (5, 7, 0.5, 0, 20),
            (6, 7, 38 / 80, 0, 19),
            (8, None, 1.0, 2, 14),
            (9, 7, 1.0, 200_025, 200_065),
            *[(doc_id, 7, 1.0, 0, 40) for doc_id in (10, 10, None)],
        ]
    )


def apply_edit_pattern(words: list[str], pattern: str) -> list[str]:
    """Apply a repeating pattern of word edits: keep (k), replace (r), delete (d), or append a word (a)."""
    edits = {"k": "{}", "r": "other", "d": "", "a": "{} more"}
    return " ".join(
        edits[pattern[i % len(pattern)]].format(word) for i, word in enumerate(words)
    ).split()


def test_recall_on_periodic_and_random_edits_against_brute_force_alignment(spark):
    rng = random.Random(1)
    common_words = generate_text(50, 12).split()

    def generate_words(seed: int, n_words: int) -> list[str]:
        words = generate_text(seed, n_words).split()
        return [
            rng.choice(common_words) if rng.random() < 0.35 else word for word in words
        ]

    items = [generate_words(100 + i, rng.randint(20, 60)) for i in range(20)]
    periodic_patterns = [
        "kkr",
        "krk",
        "rkk",
        "kkd",
        "ka",
        "kka",
        "a",
        "kr",
        "kkkr",
        "kkkd",
    ]
    random_patterns = [
        "".join(rng.choices("krda", [30 / edit_rate_tenths - 3, 1, 1, 1], k=60))
        for edit_rate_tenths in [1, 2, 3, 4] * 3
    ]
    edited_items = [
        apply_edit_pattern(item, pattern)
        for pattern in periodic_patterns + random_patterns
        for item in items
    ]
    texts = [
        generate_words(1000 + i, 30) + edited_item + generate_words(5000 + i, 30)
        for i, edited_item in enumerate(edited_items)
    ]

    word_ids = {
        word: word_id for word_id, word in enumerate(set(sum(items + texts, [])), 1)
    }
    corpus, expected = (
        np.array([word_ids[word] for word in sum(texts, [])]),
        lengths_to_offsets(list(map(len, texts))),
    ), set()
    for item_id, item in enumerate(items):
        scores = align(np.array([word_ids[word] for word in item]), *corpus).score
        contaminated_ids = np.flatnonzero(scores >= min(len(item), 26))
        expected |= {
            (doc_id, item_id, scores[doc_id] / (2 * len(item)))
            for doc_id in contaminated_ids
        }

    input_dfs = create_documents_df(
        spark, assign_doc_ids(map(" ".join, texts))
    ), create_benchmark_df(spark, assign_doc_ids(map(" ".join, items)))
    actual = {
        (row.doc_id, *leak[:2])
        for row in find_leaks(*input_dfs).collect()
        for leak in row.leaks
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 300
    assert all(
        doc_id >= len(periodic_patterns) * len(items)
        for doc_id, _, _ in expected - actual
    )


def test_shared_instruction_is_not_a_leak_or_alignment_candidate(spark, monkeypatch):
    instruction = generate_text(60, 16)
    questions = [generate_text(200 + i, 12) for i in range(60)]
    items = assign_doc_ids(
        [f"{question[:20]} {instruction} {question[20:]}" for question in questions]
    )
    items += assign_doc_ids(
        [f"{instruction} {word}" for word in generate_text(61, 20).split()], 100
    ) + assign_doc_ids([BENCHMARK_ITEM] * 30, 200)
    rows = assign_doc_ids(
        [
            f"{generate_text(400 + i, 9)} {instruction} {generate_text(500 + i, 9)}"
            for i in range(50)
        ]
    )
    rows += [(-1, items[5][1]), (-2, items[63][1]), (-3, BENCHMARK_ITEM)]

    candidate_counts = []
    original_align = decontamination._align
    monkeypatch.setattr(
        decontamination,
        "_align",
        lambda *args: candidate_counts.append(args[0].count()) or original_align(*args),
    )
    contaminated_rows = (
        find_leaks(create_documents_df(spark, rows), create_benchmark_df(spark, items))
        .filter("contaminated")
        .collect()
    )
    leaks = {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in contaminated_rows
    }
    assert leaks == {
        -1: [5],
        -2: [103],
        -3: list(range(200, 230)),
    } and candidate_counts == [3]


def test_flags_long_quotations_regardless_of_item_length(spark):
    words = generate_text(7, 500).split()
    rows = [
        (
            n,
            f"{generate_text(8, 30)} {' '.join(words[100 : 100 + n])} {generate_text(9, 30)}",
        )
        for n in (12, 13, 240)
    ]
    actual = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, " ".join(words))]),
    ).collect()
    leaks = sorted((row.doc_id, *leak) for row in actual for leak in row.leaks)
    assert leaks == [(13, 1, 13 / 500, 30, 43), (240, 1, 240 / 500, 30, 270)]


def test_detects_quotation_of_only_common_words(spark):
    common_phrase = generate_text(7, 13)
    rows = [(1, " ".join(common_phrase.split()[::-1] * 50)), (2, common_phrase)]
    benchmark_df = create_benchmark_df(
        spark, [(1, f"{generate_text(8, 50)} {common_phrase} {generate_text(9, 50)}")]
    )
    assert (
        drop_contaminated(create_documents_df(spark, rows), benchmark_df).collect()
        == rows[:1]
    )


def test_detects_high_frequency_item_with_saturated_hash_filters(
    either_spark, monkeypatch
):
    monkeypatch.setattr(HashFilter, "MAX_BITS", 64)
    rows = [
        (n, f"{generate_text(10 + n, 5)} {BENCHMARK_ITEM if n else ''}")
        for n in range(200)
    ]
    assert (
        drop_contaminated(
            create_documents_df(either_spark, rows),
            create_benchmark_df(either_spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == rows[:1]
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_empty_inputs_produce_no_leaks(spark, rows, items):
    actual = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(rows)


def test_report_lists_all_leaked_items_per_document(spark, tmp_path):
    second_item = generate_text(2, 30)
    rows = [
        (1, f"{' '.join(BENCHMARK_WORDS[:30])} {second_item}"),
        (2, generate_text(3, 30)),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_benchmark_df(spark, [(7, BENCHMARK_ITEM), (8, second_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert to_sorted_tuples(
        queries.benchmark_leaks(spark, str(tmp_path)).collect()
    ) == [
        (1, True, 2, 8, 1.0, [(8, 1.0, 30, 60), (7, 0.75, 0, 30)]),
        (2, False, 0, None, 0.0, []),
    ]


def test_report_flags_same_documents_as_duckdb_substring_join(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged = (
        queries.benchmark_leaks(spark, dataset_dir)
        .filter("contaminated")
        .select("doc_id")
        .collect()
    )
    assert flagged and to_sorted_tuples(flagged) == to_sorted_tuples(
        connect_duckdb_documents(dataset_dir).sql(reference_sql).fetchall()
    )
