from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closeline.crosscheck import load_query
from closeline.llm import queries
from closeline.llm.deep_shallow import compute_suffix_ranks
from closeline.llm.passages import ByteUnits, with_repeated_spans
from closeline.llm.substring_dedup import (
    ReferenceBlock,
    factorize,
    long_factors,
    remove_repeated_words,
)
from closeline.llm.suffix_dedup import (
    ordered_ties,
    remove_repeated_bytes,
    remove_shared_passages,
    tied_suffixes,
)
from closeline.llm.texts import Texts, Words
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    assign_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.llm.sample_tables import connect_duckdb_documents

# Sampling from a small set of chunks makes long common prefixes likely.
repetitive_chunks = st.lists(
    st.sampled_from([b"a" * 20, b"ab" * 70, b"a", b"b", b"\x00", b"\xff"]),
    min_size=1,
    max_size=12,
)


def compute_duplicate_mask(sequences: list, window: int) -> list[list[bool]]:
    """Return a brute-force mask per sequence of the positions covered by a window that occurs more than once."""
    ngrams_by_sequence = [
        [tuple(sequence[i : i + window]) for i in range(len(sequence) - window + 1)]
        for sequence in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    masks = [[False] * len(sequence) for sequence in sequences]
    for ngrams, mask in zip(ngrams_by_sequence, masks):
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + window] = [True] * window
    return masks


def compute_previously_seen_mask(sequences: list, window: int) -> list[list[bool]]:
    """Return a brute-force mask per sequence of the positions covered by a previously seen window."""
    seen = set()
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for i in range(len(sequence) - window + 1):
            if sequence[i : i + window] in seen:
                mask[i : i + window] = [True] * window
            seen.add(sequence[i : i + window])
    return masks


def spans_to_mask(spans, sequences: list) -> list[list[bool]]:
    masks = [[False] * len(sequence) for sequence in sequences]
    for row, start, end in zip(*spans):
        masks[row][start:end] = [True] * (end - start)
    return masks


def runs(mark: list[bool]) -> list[tuple[int, int]]:
    run_indices = [
        [i for i, _ in run]
        for is_masked, run in groupby(enumerate(mark), lambda pair: pair[1])
        if is_masked
    ]
    return [(run[0], run[-1] + 1) for run in run_indices]


def generate_edge_case_rows() -> list[tuple]:
    shared_passage = generate_text(1, 40)
    duplicate_text = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(100 + n, n % 9)} {shared_passage} {generate_text(200 + n, 12)}"
            for n in range(25)
        ],
        *[duplicate_text] * 12,
        duplicate_text.replace(" ", "\n  "),
        f"{generate_text(3, 20)} between {generate_text(3, 20)}",
        *["la " * count for count in (12, 13, 14, 15, 300)],
        *["z" * count for count in (48, 49, 50, 51, 500)],
        *[
            f"{generate_text(300 + period, period)} " * (2 + 14 // period)
            for period in range(1, 12)
        ],
        generate_text(4, 60),
    ]
    duplicate_row = (900, generate_text(5, 30))
    duplicate_id_rows = [
        (901, generate_text(6, 30)),
        (901, f"{generate_text(7, 9)} {shared_passage}"),
    ]
    return [
        *assign_doc_ids(texts),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, shared_passage),
        (None, generate_text(8, 30)),
    ]


@settings(deadline=None, max_examples=150)
@given(repetitive_chunks, st.integers(1, 200), st.integers(1, 200))
def test_deep_shallow_ranks_match_naive_sort(chunks, first_depth, second_depth):
    data = b"".join(chunks) * 2
    starts, sizes, expected = [], [], []
    for depth in (first_depth, second_depth):
        group_starts = range(len(data) - depth + 1)
        sorted_suffixes = sorted(data[start : start + depth] for start in group_starts)
        rank_by_suffix = {
            suffix: len(starts) + i
            for i, suffix in reversed(list(enumerate(sorted_suffixes)))
        }
        expected += [
            rank_by_suffix[data[start : start + depth]] for start in group_starts
        ]
        starts += group_starts
        sizes.append(len(group_starts))
    depths = np.array([first_depth, second_depth])
    ranks = compute_suffix_ranks(
        np.frombuffer(data, np.uint8), np.array(starts, int), np.array(sizes), depths
    )
    assert ranks.tolist() == expected


@settings(deadline=None, max_examples=150)
@given(st.lists(repetitive_chunks, min_size=1, max_size=6), st.integers(1, 60))
def test_tied_suffixes_cover_repeated_windows(chunks_by_passage, window):
    passages = [b"".join(chunks).ljust(window, b"c") for chunks in chunks_by_passage]
    assert spans_to_mask(
        tied_suffixes(Texts.of(pa.array(passages)), window), passages
    ) == compute_duplicate_mask(passages, window)
    *spans, is_later = ordered_ties(Texts.of(pa.array(passages)), window)
    assert spans_to_mask(
        [values[is_later] for values in spans], passages
    ) == compute_previously_seen_mask(passages, window)


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.sets(st.integers(0, 119), max_size=4)),
        min_size=2,
        max_size=6,
    )
)
def test_mid_window_differences_cause_no_false_positives_or_negatives(variants):
    original = generate_text(1, 60).encode()[:120]
    edited = [
        bytes(0 if i in edits else byte for i, byte in enumerate(original))[start:]
        for start, edits in variants
    ]
    *spans, is_later = ordered_ties(Texts.of(pa.array(edited)), 40)
    assert spans_to_mask(spans, edited) == compute_duplicate_mask(edited, 40)
    assert spans_to_mask(
        [values[is_later] for values in spans], edited
    ) == compute_previously_seen_mask(edited, 40)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from("aabc"), min_size=6, max_size=25),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 6),
)
def test_long_factors_cover_repeated_windows(passages, window):
    spans = long_factors(Texts.of(pa.array(map(" ".join, passages))), window)
    assert spans_to_mask(spans, passages) == compute_duplicate_mask(passages, window)


def test_detects_repeat_spanning_greedy_factor_boundary():
    passages = Texts.of(pa.array(["x a b c d", "x a b y", "a b c d"]))
    starts, lengths = factorize(ReferenceBlock(Words.of(passages)))
    assert list(zip(starts[:2], lengths[:2])) == [(0, 3), (3, 2)]
    assert list(zip(*long_factors(passages, 4))) == [(0, 1, 5), (2, 0, 4)]


@pytest.mark.parametrize(
    "session, max_bucket", [("spark", 512), ("shuffling_spark", 3)]
)
def test_remove_repeated_bytes_matches_brute_force(request, session, max_bucket):
    rows = generate_edge_case_rows()
    documents_df = with_clashing_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    )
    result_rows = remove_repeated_bytes(documents_df, 48, max_bucket).collect()
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            runs(mask),
            bytes(byte for byte, is_duplicate in zip(text, mask) if not is_duplicate),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, compute_duplicate_mask(texts, 48)
        )
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert {(row.origin, row.anchor, row["dotted.name"]) for row in result_rows} == {
        ("extra",) * 3
    }


@pytest.mark.parametrize(
    "session, max_bucket", [("spark", 512), ("shuffling_spark", 3)]
)
def test_remove_repeated_words_matches_brute_force(request, session, max_bucket):
    rows = generate_edge_case_rows()
    documents_df = with_clashing_columns(
        create_documents_df(request.getfixturevalue(session), rows)
    )
    result_rows = remove_repeated_words(documents_df, 12, max_bucket).collect()
    word_lists = [(text or "").encode().split() for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            runs(mask),
            b" ".join(
                word for word, is_duplicate in zip(words, mask) if not is_duplicate
            ).decode(),
        )
        for (doc_id, _), words, mask in zip(
            rows, word_lists, compute_duplicate_mask(word_lists, 12)
        )
    ]
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row.kept_text)
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "session, max_bucket, max_share", [("spark", 512, 0), ("shuffling_spark", 3, 0.7)]
)
def test_remove_shared_passages_matches_brute_force(
    request, session, max_bucket, max_share
):
    documents_df = with_clashing_columns(
        create_documents_df(request.getfixturevalue(session), generate_edge_case_rows())
    )
    sorted_rows = (
        documents_df.select("doc_id", "text")
        .distinct()
        .orderBy("doc_id", F.xxhash64("text"))
        .collect()
    )
    texts = [(text or "").encode() for _, text in sorted_rows]
    expected = {
        row: runs(
            duplicate_mask
            if sum(duplicate_mask) <= max_share * len(duplicate_mask)
            else seen_mask
        )
        for row, duplicate_mask, seen_mask in zip(
            sorted_rows,
            compute_duplicate_mask(texts, 48),
            compute_previously_seen_mask(texts, 48),
        )
    }
    result_rows = remove_shared_passages(
        documents_df, 48, max_bucket, max_share
    ).collect()
    assert len(result_rows) == len(generate_edge_case_rows())
    assert all(
        list(map(tuple, row.spans)) == expected[row.doc_id, row.text]
        for row in result_rows
    )
    assert all(
        set(row.kept_text.split()) <= set(row.text.split())
        for row in result_rows
        if " " in (row.text or "")
    )


def test_search_within_shorter_window_spans_matches_brute_force(spark):
    rows = generate_edge_case_rows()
    texts = [(text or "").encode() for _, text in rows]
    result_rows = remove_repeated_bytes(
        create_documents_df(spark, rows), 48, shorter_bytes=20
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), list(map(tuple, row.shorter_spans)))
        for row in result_rows
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(runs, compute_duplicate_mask(texts, 48)),
        map(runs, compute_duplicate_mask(texts, 20)),
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_tasks_respect_max_bucket_when_all_documents_share_a_passage(spark):
    def find_spans_with_size_check(passages, window):
        if len(passages.offsets) - 1 > 20:
            raise MemoryError("bucket too large")
        return tied_suffixes(passages, window)

    shared_passage = generate_text(1, 30, "abcdef")
    rows = [
        (
            n,
            f"{generate_text(10 + n, 20)} {shared_passage} {generate_text(1000 + n, 20)}",
        )
        for n in range(300)
    ]
    result_rows = with_repeated_spans(
        create_documents_df(spark, rows),
        ByteUnits,
        64,
        find_spans_with_size_check,
        max_bucket=20,
    ).collect()
    assert all(
        shared_passage.encode()
        in row.text.encode()[row.spans[0].start : row.spans[0].end]
        for row in result_rows
    )


def test_removes_repeat_at_end_of_long_text_and_keeps_valid_utf8(spark):
    long_text = generate_text(1, 300_000)
    tail = generate_text(2, 80, "abc")
    # "é" and "ĩ" share their last UTF-8 byte, so the repeat starts mid-character.
    documents_df = create_documents_df(
        spark, [(1, f"{long_text} é{tail}"), (2, f"ĩ{tail}")]
    )
    byte_dedup_rows = remove_repeated_bytes(documents_df).orderBy("doc_id").collect()
    assert [row.kept_text for row in byte_dedup_rows] == [f"{long_text} ", ""]
    assert bytes(byte_dedup_rows[1].kept_bytes) == "ĩ".encode()[:1]
    word_dedup_rows = remove_repeated_words(documents_df).orderBy("doc_id").collect()
    assert [list(map(tuple, row.spans)) for row in word_dedup_rows] == [
        [(300_001, 300_080)],
        [(1, 80)],
    ]


def test_only_spans_remain_in_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    remove_repeated_bytes(
        create_documents_df(session, assign_doc_ids([generate_text(1, 100)] * 2))
    )
    assert [path.name.split("-")[0] for path in tmp_path.glob("closeline/*/*")] == [
        "step"
    ]


@pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_shared_passages, remove_repeated_words]
)
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_repeated_words_report_matches_sql(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    expected = (
        connect_duckdb_documents(dataset_dir)
        .sql(load_query("words_outside_repeats"))
        .fetchall()
    )
    assert_same_rows(queries.repeated_words(spark, dataset_dir).collect(), expected)


def test_repeated_bytes_report_matches_brute_force(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    doc_ids, texts = zip(
        *connect_duckdb_documents(dataset_dir)
        .sql("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )

    def compute_masks(window: int) -> list[np.ndarray]:
        counts = Counter(
            text[i : i + window]
            for text in texts
            for i in range(len(text) - window + 1)
        )
        masks = [np.zeros(len(text), bool) for text in texts]
        for text, mask in zip(texts, masks):
            for i in range(len(text) - window + 1):
                if counts[text[i : i + window]] > 1:
                    mask[i : i + window] = True
        return masks

    expected = []
    for doc_id, text, mask, shorter_window_mask in zip(
        doc_ids, texts, compute_masks(400), compute_masks(200)
    ):
        kept_digest = sha256(np.frombuffer(text, np.uint8)[~mask].tobytes()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                int(mask.sum()),
                len(runs(mask)),
                kept_digest,
                int(shorter_window_mask.sum()),
            )
        )
    assert to_sorted_tuples(
        queries.repeated_bytes(spark, dataset_dir).collect()
    ) == to_sorted_tuples(expected)
