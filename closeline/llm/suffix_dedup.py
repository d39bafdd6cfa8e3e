"""Remove long duplicate byte strings from a corpus using suffix sorting.

The full suffix array is never materialized. Spark partitions the suffixes so that those with the same
first `min_bytes` share a bucket (see `passages`), each task sorts its buckets (see `deep_shallow`), and
suffixes that are equal to that depth are duplicates.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.llm.arrays import GOLDEN_RATIO_64, concat_ranges, find_run_starts
from closeline.llm.batches import make_arrow_udf
from closeline.llm.deep_shallow import KEY_BYTES, is_tied, compute_suffix_ranks
from closeline.llm.passages import (
    MAX_BUCKET_SIZE,
    ByteUnits,
    OrderedSpans,
    Spans,
    outside,
    find_repeated_spans,
    documents_to_passages,
    with_spans,
)
from closeline.llm.rows import (
    join_results,
    scratch_tables,
    shuffles_released,
    unique_column_name,
)
from closeline.llm.texts import Texts

MIN_BYTES = 400

# The size of 50 three-letter words, so any longer passage of ordinary prose meets this threshold.
PASSAGE_BYTES = 200

# Passages per sort batch. Only a few suffixes of each are sorted, so it takes this many to amortize numpy overhead.
BLOCK_SIZE = 4096

# Spans shrink to avoid splitting words of up to this many bytes. Longer runs are treated as a script without spaces.
_LONGEST_WORD = 40
_WORD_END = re.compile(rb"(?<=\S)\S{1,%d}(?=\s)" % _LONGEST_WORD)
_WORD_BEGINNING = re.compile(rb"(?<=\s)\S{2,}\Z")


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket: int = MAX_BUCKET_SIZE,
    shorter_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones, and duplicates are detected on the original input. Adds:

    - `spans`: the removed ranges, as `start` and exclusive `end` UTF-8 byte offsets;
    - `kept_bytes`: exactly the remaining bytes;
    - `kept_text`: the remaining bytes as a string, dropping partial characters at span boundaries;
    - `shorter_spans`, if `shorter_bytes` is set: the ranges that would be removed at that threshold. They are
      found first, and since they contain every longer duplicate, the second search is limited to them.

    A null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Rows are identified
    by position, not by id: repeated rows count as duplicates, and null or shared ids are allowed.
    Texts are never truncated. Other columns pass through unless they share a name with an output column,
    and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = documents_to_passages(documents)
    if shorter_bytes is None:
        spans_df = _find_duplicate_spans(texts, min_bytes, max_bucket)
    else:
        spans_df = _find_nested_spans(texts, shorter_bytes, min_bytes, max_bucket)
    return with_spans(documents, spans_df).withColumns(
        {
            "kept_bytes": make_arrow_udf(spark, _remove_byte_spans, "binary")(
                "text", "spans"
            ),
            "kept_text": make_arrow_udf(spark, _remove_text_spans, "string")(
                "text", "spans"
            ),
        }
    )


def remove_shared_passages(
    documents: DataFrame,
    min_bytes: int = PASSAGE_BYTES,
    max_bucket: int = MAX_BUCKET_SIZE,
    max_share: float = 0.5,
) -> DataFrame:
    """Remove duplicate substrings of `min_bytes` bytes without deleting every copy of a text or splitting words.

    Duplicates that make up at most `max_share` of a document are treated as boilerplate and all removed.
    A document above that share is a near-duplicate, and loses only content that occurred earlier: in a lower
    `doc_id` (nulls first) or earlier in the same text. Texts that share an id are ordered by hash.
    With `max_share=0`, every first occurrence is kept.

    Adds the removed `spans`, as in `remove_repeated_bytes`, and `kept_text`, which preserves words that cross
    a span boundary and joins the remaining segments with newlines. Also adds `has_repeats`, which is true
    even if the duplicates are kept as first occurrences.

    A null text is treated as empty, and a text without spans is unchanged. Repeated rows count as one document
    and get the same result. Texts are never truncated. Other columns pass through unless they share a name
    with an output column, and empty input returns no rows.
    """
    with shuffles_released(documents.sparkSession):
        spans_df = _find_duplicate_spans(
            documents_to_passages(documents), min_bytes, max_bucket, ordered=True
        )
    temp_column = unique_column_name(documents, "found")
    joined_df = join_results(
        documents,
        spans_df.select("origin", F.struct("spans", "later_spans").alias(temp_column)),
        temp_column,
    )
    n_duplicate_bytes = F.aggregate(
        F.col(temp_column)["spans"],
        F.lit(0.0),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_boilerplate = n_duplicate_bytes <= max_share * F.octet_length("text")
    spans = F.coalesce(
        F.when(is_boilerplate, F.col(temp_column)["spans"]),
        F.col(temp_column)["later_spans"],
        F.array(),
    )
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession, _remove_word_aligned_spans, "string"
    )
    deduplicated_df = joined_df.withColumn("spans", spans).withColumn(
        "kept_text", remove_spans_udf("text", "spans")
    )
    return deduplicated_df.withColumn("has_repeats", F.isnotnull(temp_column)).drop(
        temp_column
    )


def tied_suffixes(passages: Texts, window: int) -> Spans:
    """Return the spans covered by substrings of `window` bytes that occur more than once."""
    return Spans(*ordered_ties(passages, window)[:3])


def ordered_ties(passages: Texts, window: int) -> OrderedSpans:
    """Return the spans of `tied_suffixes`, each flagged as a first or later occurrence.

    An initial sparse sort compares one full-length suffix per passage to find exact duplicate passages.
    Only the first of each group of duplicates takes part in the sort of individual windows.
    """
    data, offsets = passages
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths, kind="stable")
    depths, bucket_sizes = np.unique(lengths, return_counts=True)
    first_rows, later_rows = _split_first_occurrences(
        length_order,
        compute_suffix_ranks(data, offsets[length_order], bucket_sizes, depths),
    )
    distinct_rows = np.delete(np.arange(len(lengths)), later_rows)
    first_starts, later_starts = _find_covering_duplicates(
        passages,
        concat_ranges(offsets[distinct_rows], lengths[distinct_rows] - window + 1),
        window,
    )

    def build_spans(
        full_rows: np.ndarray, window_starts: np.ndarray, is_later: bool
    ) -> OrderedSpans:
        row_indices = np.searchsorted(offsets, window_starts, "right") - 1
        run_starts = np.flatnonzero(
            (np.diff(row_indices, prepend=-1) > 0)
            | (np.diff(window_starts, prepend=0) > window)
        )
        start = window_starts[run_starts] - offsets[row_indices[run_starts]]
        end = (
            window_starts[np.roll(run_starts, -1) - 1]
            - offsets[row_indices[run_starts]]
            + window
        )
        span_fields = (
            np.r_[full_rows, row_indices[run_starts]],
            np.r_[np.zeros_like(full_rows), start],
            np.r_[lengths[full_rows], end],
        )
        return OrderedSpans(
            *span_fields, np.full(len(full_rows) + len(run_starts), is_later)
        )

    return OrderedSpans(
        *map(
            np.concatenate,
            zip(
                build_spans(first_rows, first_starts, False),
                build_spans(later_rows, later_starts, True),
            ),
        )
    )


def _find_covering_duplicates(
    passages: Texts, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subset of `_find_duplicate_windows` with the same coverage, both overall and for later occurrences.

    Windows that start in the same `window`-sized chunk overlap, so the outermost duplicates cover those
    between them. The first pass therefore sorts only the outermost candidates and their possible matches.
    If one of them is a false positive, a second pass sorts its whole chunk.
    """
    data, offsets = passages
    starts, group_ids = _group_by_prefix_and_suffix(data, starts, window)
    chunk_starts = (
        starts
        - (starts - offsets[np.searchsorted(offsets, starts, "right") - 1]) % window
    )
    is_first = group_ids == np.arange(len(starts))

    def select_outermost(indices: np.ndarray) -> np.ndarray:
        run_starts = find_run_starts(chunk_starts[indices])
        return indices[np.r_[run_starts, run_starts - 1]]

    def verify_groups(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _find_duplicate_windows(
            data,
            starts[np.isin(group_ids, group_ids[candidates], kind="table")],
            window,
        )

    first_candidates = select_outermost(np.flatnonzero(is_first))
    later_candidates = select_outermost(np.flatnonzero(~is_first))
    first_starts, later_starts = verify_groups(
        np.r_[first_candidates, later_candidates]
    )
    false_positives = np.r_[
        first_candidates[~np.isin(starts[first_candidates], first_starts)],
        later_candidates[~np.isin(starts[later_candidates], later_starts)],
    ]
    extra_first_starts, extra_later_starts = verify_groups(
        np.isin(chunk_starts, chunk_starts[false_positives], kind="table")
    )
    return np.union1d(first_starts, extra_first_starts), np.union1d(
        later_starts, extra_later_starts
    )


def _group_by_prefix_and_suffix(
    data: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `starts` whose windows share a prefix-and-suffix hash, each with the first index of its group."""
    key_width = min(KEY_BYTES, window)
    keys_by_offset = np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(KEY_BYTES, np.uint8)], strides=(1,)
    )
    mask = np.uint64((1 << 8 * key_width) - 1)
    prefix_hashes = (keys_by_offset[starts] & mask) * GOLDEN_RATIO_64
    hashes = (
        (prefix_hashes ^ prefix_hashes >> np.uint64(29))
        + (keys_by_offset[starts + window - key_width] & mask)
    ) * GOLDEN_RATIO_64
    # Prefilter with a counting table: most hashes are alone in their slot and can skip the exact comparison.
    is_candidate = is_tied(
        (hashes >> np.uint64(62 - len(starts).bit_length())).view(np.int64)
    )
    starts = starts[is_candidate]
    hashes = hashes[is_candidate]
    _, first_indices, group_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    has_match = is_tied(group_ids)
    return (
        starts[has_match],
        (np.cumsum(has_match) - 1)[first_indices[group_ids[has_match]]],
    )


def _find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes to depth `window` and return the starts of first and later occurrences of duplicates."""
    # As in the original algorithm, a counting sort on two bytes creates the initial buckets.
    prefixes = data[starts].astype(np.uint16) << 8 | data[starts + min(window - 1, 1)]
    starts = starts[np.argsort(prefixes, kind="stable")]
    bucket_sizes = np.bincount(prefixes)
    bucket_sizes = bucket_sizes[bucket_sizes > 0]
    return _split_first_occurrences(
        starts,
        compute_suffix_ranks(
            data, starts, bucket_sizes, np.full(len(bucket_sizes), window)
        ),
    )


def _split_first_occurrences(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the `positions` with tied ranks into the lowest per rank and the rest, both sorted ascending."""
    tied_indices = np.flatnonzero(is_tied(ranks))
    min_positions = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, ranks[tied_indices], positions[tied_indices])
    is_first = positions[tied_indices] == min_positions[ranks[tied_indices]]
    return np.sort(positions[tied_indices[is_first]]), np.sort(
        positions[tied_indices[~is_first]]
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_bucket: int, ordered: bool = False
) -> DataFrame:
    matcher = ordered_ties if ordered else tied_suffixes
    return find_repeated_spans(
        texts, ByteUnits, window, matcher, max_bucket, ordered, BLOCK_SIZE
    )


def _find_nested_spans(
    texts: DataFrame, shorter_bytes: int, min_bytes: int, max_bucket: int
) -> DataFrame:
    if shorter_bytes > min_bytes:
        raise ValueError("shorter_bytes may not exceed min_bytes")
    with scratch_tables(texts.sparkSession) as store, shuffles_released(
        texts.sparkSession
    ):
        shorter_spans_df = _find_duplicate_spans(texts, shorter_bytes, max_bucket)
        exploded_df = texts.join(shorter_spans_df, "origin").select(
            "origin", "text", F.inline("spans")
        )
        candidates_df = store(
            exploded_df.selectExpr(
                "origin",
                "start AS base",
                "substr(text, start + 1, end - start) AS text",
            )
        )
        longer_spans_df = _find_duplicate_spans(candidates_df, min_bytes, max_bucket)
    return shorter_spans_df.withColumnRenamed("spans", "shorter_spans").join(
        longer_spans_df, "origin", "left"
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(segments) for segments in _iter_remaining_segments(texts, spans)],
        pa.binary(),
    )


def _remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_remaining_segments(texts, spans)
    ]
    return pa.array(kept_texts, pa.string())


def _remove_word_aligned_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, text_spans: list[dict]) -> str:
        if text_spans:
            segments = outside(
                text, [_align_to_word_boundaries(text, **span) for span in text_spans]
            )
            text = b"\n".join(filter(None, map(bytes.strip, segments)))
        return text.decode(errors="ignore")

    return pa.array(
        map(remove_spans, Texts.of(texts).column().to_pylist(), spans.to_pylist()),
        pa.string(),
    )


def _align_to_word_boundaries(text: bytes, start: int, end: int) -> dict:
    if word_end_match := _WORD_END.match(text, start, end):
        start = word_end_match.end()
    if end < len(text) and (
        word_start_match := _WORD_BEGINNING.search(
            text, max(end - _LONGEST_WORD, start), end + 1
        )
    ):
        end = word_start_match.start()
    return {"start": start, "end": end}


def _iter_remaining_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    return map(outside, Texts.of(texts).column().to_pylist(), spans.to_pylist())
