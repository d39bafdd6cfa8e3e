"""Partition a corpus into size-bounded buckets of candidate duplicate passages.

A window is a fixed number of consecutive units (bytes or words). Its anchor is its minimizer, the
minimum hash of the n-grams inside it, so equal windows have equal anchors. Adjacent windows usually
share an anchor and are shuffled together as one passage. Every window belongs to exactly one passage,
and all its occurrences land in the bucket for its anchor, where a matcher compares the actual text.

Anchors are counted before any text is shuffled, and passages whose anchor occurs only once are dropped.
A bucket that is too large for one task is deduplicated and then split by anchors over longer n-grams.
At the last level the n-gram is the whole window, so deduplication leaves at most one passage per
length. Hashes only determine partitioning, never whether text counts as repeated.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.functions.joins import lookup_join
from closeline.llm.arrays import (
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    sliding_min,
)
from closeline.llm.batches import map_texts, rebatch_by_key
from closeline.llm.rows import (
    Materializer,
    join_results,
    origin,
    scratch_tables,
    get_column_type,
)
from closeline.llm.texts import Texts, Words
from closeline.workspace import materialize

MAX_BUCKET_SIZE = 512

# N-gram length at each bucketing level, as a fraction of the window size.
NGRAM_FRACTIONS = (1 / 4, 3 / 4, 15 / 16, 1)

# Number of windows hashed at a time, small enough to fit in the CPU cache.
HASH_BLOCK_SIZE = 1 << 15


class Spans(NamedTuple):
    """Spans within passages: the passage's row index, and the start and exclusive end offsets in units."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class OrderedSpans(NamedTuple):
    """`Spans` with a flag that distinguishes later occurrences of a window from the first."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_later: np.ndarray


# Takes complete buckets of passages and the window size, and returns spans covering exactly the repeated windows.
Matcher = Callable[[Texts, int], Spans | OrderedSpans]


class ByteUnits:
    """Texts as sequences of bytes."""

    def __init__(self, texts: Texts):
        self.values, self.offsets = texts

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return start, end

    @staticmethod
    def canonical(passage: Column) -> Column:
        return passage


class WordUnits:
    """Texts as sequences of words, ignoring differences in whitespace."""

    def __init__(self, texts: Texts):
        self.words = Words.of(texts)
        self.values, self.offsets = self.words.spelled.hashes(), self.words.offsets

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.starts[start], self.words.ends[end - 1]

    @staticmethod
    def canonical(passage: Column) -> Column:
        return F.regexp_replace(passage.cast("string"), r"[ \t-\r]+", " ").cast(
            "binary"
        )


Units = type[ByteUnits] | type[WordUnits]


def with_repeated_spans(
    documents: DataFrame,
    units: Units,
    window: int,
    matcher: Matcher,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Run `find_repeated_spans` over the full texts of `documents` and add the resulting spans."""
    return with_spans(
        documents,
        find_repeated_spans(
            documents_to_passages(documents), units, window, matcher, max_bucket
        ),
    )


def documents_to_passages(documents: DataFrame) -> DataFrame:
    """Convert each document to a single passage whose `text` starts at unit offset `base` of its `origin`."""
    return documents.select(
        origin().alias("origin"),
        F.lit(0).cast("long").alias("base"),
        F.col("text").cast("binary").alias("text"),
    )


def with_spans(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join the span arrays in `spans_df` to `documents` by `origin`, defaulting to empty arrays."""
    span_cols = spans_df.drop("origin").columns
    return join_results(documents, spans_df, *span_cols).withColumns(
        {name: F.coalesce(name, F.array()) for name in span_cols}
    )


def find_repeated_spans(
    texts: DataFrame,
    units: Units,
    window: int,
    matcher: Matcher,
    max_bucket: int,
    ordered: bool = False,
    block_size: int | None = None,
) -> DataFrame:
    """Return the sorted, maximal `spans` covered by repeated windows, for each `origin` that has any.

    Spans have a zero-based `start` and an exclusive `end`. Buckets with more than `max_bucket` passages
    are split, which bounds task memory without changing the result. The matcher receives complete
    buckets, up to `block_size` passages at a time (default: `max_bucket`). The search runs eagerly.

    If `ordered`, rows with the same origin count as one, and `later_spans` excludes each window's first occurrence
    by origin and position. The matcher receives each bucket in that order and returns `OrderedSpans`.
    """
    if window < 1 or max_bucket < 1:
        raise ValueError("window and max_bucket must be positive")
    buckets, duplicate_spans = [], []
    with scratch_tables(texts.sparkSession) as materializer:
        for gram in sorted(
            {max(int(window * fraction), 1) for fraction in NGRAM_FRACTIONS}
        ):
            passages = materializer(
                _find_shared_passages(texts, units, window, gram, materializer)
            )
            buckets.append(passages.filter(F.col("bucket_size") <= max_bucket))
            oversized = passages.filter(F.col("bucket_size") > max_bucket)
            if oversized.isEmpty():
                break
            deduplicated = materializer(_deduplicate_passages(oversized, units))
            duplicate_spans.append(
                _find_duplicate_spans(oversized, deduplicated, ordered)
            )
            texts = deduplicated.selectExpr("origin", "start AS base", "text")
        else:
            buckets.append(deduplicated)
        spans = union_by_name(
            [
                _match_passages(
                    union_by_name(buckets),
                    window,
                    matcher,
                    block_size or max_bucket,
                    ordered,
                ),
                *duplicate_spans,
            ]
        )
        return materialize(
            _merge_ordered(spans) if ordered else _merge(spans, "origin")
        )


def outside(sequence: Sequence, spans: list[dict]) -> list[Sequence]:
    """Return the slices of a document's units before, between and after its `spans`."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(sequence)]
    return [sequence[start:end] for start, end in zip(starts, ends)]


def _find_shared_passages(
    texts: DataFrame, units: Units, window: int, gram: int, materializer: Materializer
) -> DataFrame:
    """Return passages whose anchor occurs more than once. `base` is each text's unit offset in its document."""
    location_cols = ["start", "end", "anchor", "first_byte", "n_bytes"]
    schema = f"origin {get_column_type(texts, 'origin')}, base long, {' long, '.join(location_cols)} long, recurs boolean"
    locations = materializer(
        map_texts(
            texts,
            partial(_locate_passages, units=units, window=window, gram=gram),
            schema,
        )
    )
    buckets = locations.groupBy("anchor").agg(
        F.count("*").alias("bucket_size"), F.bool_or("recurs").alias("recurs")
    )
    bucket_sizes = materializer(
        buckets.filter("bucket_size > 1 OR recurs").drop("recurs")
    )
    candidates = (
        lookup_join(locations, bucket_sizes, "anchor")
        .groupBy("origin", "base")
        .agg(
            F.sort_array(F.collect_set(F.struct(*location_cols, "bucket_size"))).alias(
                "places"
            )
        )
    )
    return (
        texts.join(candidates, ["origin", "base"])
        .select("origin", "text", F.inline("places"))
        .selectExpr(
            "anchor",
            "bucket_size",
            "origin",
            "start",
            "end",
            "substr(text, first_byte + 1, n_bytes) AS text",
        )
    )


def _locate_passages(
    batch: pa.RecordBatch, units: Units, window: int, gram: int
) -> dict:
    texts = Texts.of(batch["text"])
    sequence = units(texts)
    run_starts, anchors, anchor_hits = _find_anchor_runs(sequence.values, window, gram)

    # Runs are computed over the whole batch. Split them at text boundaries and drop windows that cross one.
    limits = np.maximum(sequence.offsets[1:] - window + 1, sequence.offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, sequence.offsets, limits]))
    row = np.searchsorted(sequence.offsets, boundaries[:-1], "right") - 1
    n_windows = np.where(boundaries[:-1] < limits[row], np.diff(boundaries), 0)

    # Periodic text can keep the same anchor indefinitely, so cap each passage at `window` windows.
    n_passages = -(-n_windows // window)
    run = np.repeat(np.arange(len(row)), n_passages)
    start = boundaries[run] + concat_ranges(0, n_passages) * window
    last_window = np.minimum(start + window, boundaries[run + 1]) - 1
    end = last_window + window

    row = row[run]
    first_byte, end_byte = sequence.byte_range(start, end)
    base = batch["base"].to_numpy()[row]
    return {
        "origin": batch["origin"].take(row),
        "base": base,
        "start": base + start - sequence.offsets[row],
        "end": base + end - sequence.offsets[row],
        "anchor": anchors[np.searchsorted(run_starts, start, "right") - 1],
        "first_byte": first_byte - texts.offsets[row],
        "n_bytes": end_byte - first_byte,
        # A passage can contain an internal repeat only if its anchor occurs again after the first window.
        "recurs": np.searchsorted(anchor_hits, last_window, "right")
        > np.searchsorted(anchor_hits, start, "right"),
    }


def _find_anchor_runs(
    values: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first window, each run's anchor, and the windows whose last n-gram is their anchor."""
    block_results = [(np.zeros(0, np.int64),) * 3]
    for offset in range(0, len(values) - window + 1, HASH_BLOCK_SIZE):
        hashes = hash_ngrams(
            values[offset : offset + HASH_BLOCK_SIZE + window - 1], gram
        )
        min_hashes = sliding_min(hashes, window - gram + 1)
        starts = find_run_starts(min_hashes)
        block_results.append(
            (
                offset + starts,
                min_hashes[starts],
                offset + np.flatnonzero(min_hashes == hashes[window - gram :]),
            )
        )
    run_starts, anchors, anchor_hits = map(np.concatenate, zip(*block_results))
    merged_runs = find_run_starts(anchors)
    return run_starts[merged_runs], anchors[merged_runs], anchor_hits


def _deduplicate_passages(passages: DataFrame, units: Units) -> DataFrame:
    """Keep the first occurrence of each passage. Partial aggregation combines duplicates before the shuffle."""
    location = F.struct("origin", "start", "end")
    return (
        passages.groupBy("anchor", units.canonical(F.col("text")).alias("text"))
        .agg(
            F.count("*").alias("copies"),
            F.min(location).alias("place"),
            F.max(location).alias("last_place"),
        )
        .selectExpr(
            "anchor", "place.*", "text", "copies", "place = last_place AS has_one_place"
        )
    )


def _find_duplicate_spans(
    passages: DataFrame, deduplicated: DataFrame, ordered: bool
) -> DataFrame:
    """Return one span per location for the passages that deduplication found to be repeated in full.

    Uses an aggregation so that the locations of a heavily duplicated row are combined before the shuffle.
    """
    location_cols = ["origin", "start", "end"]
    first_occurrences = deduplicated.selectExpr(
        *location_cols, f"{'has_one_place' if ordered else 'copies = 1'} AS is_alone"
    )
    flagged = (
        union_by_name([passages.select(location_cols), first_occurrences])
        .groupBy(location_cols)
        .agg(F.max("is_alone").alias("is_alone"))
    )
    return flagged.filter("is_alone IS NOT true").selectExpr(
        *location_cols, "is_alone IS NULL AS is_later"
    )


def _match_passages(
    passages: DataFrame, window: int, matcher: Matcher, block_size: int, ordered: bool
) -> DataFrame:
    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", block_size):
            matches = matcher(Texts.of(block["text"]), window)
            base = block["start"].to_numpy()[matches.row]
            spans = {
                "origin": block["origin"].take(matches.row),
                "start": base + matches.start,
                "end": base + matches.end,
            }
            yield pa.record_batch(
                {**spans, "is_later": matches.is_later} if ordered else spans
            )

    partitioned = passages.select("anchor", "origin", "start", "text").repartition(
        "anchor"
    )
    if ordered:
        location = F.struct("origin", "start")
        prev_location = F.lag(location).over(
            Window.partitionBy("anchor").orderBy("origin", "start")
        )
        partitioned = (
            partitioned.withColumn("again", location.eqNullSafe(prev_location))
            .filter("NOT again")
            .drop("again")
        )
    schema = f"origin {get_column_type(passages, 'origin')}, start long, end long{', is_later boolean' if ordered else ''}"
    return partitioned.sortWithinPartitions("anchor", "origin", "start").mapInArrow(
        match_partition, schema
    )


def _merge_ordered(spans: DataFrame) -> DataFrame:
    exploded = spans.selectExpr(
        "*", "explode(array_distinct(array(false, is_later))) AS only_later"
    )
    grouped = _merge(exploded, "origin", "only_later").groupBy("origin")
    return grouped.agg(
        F.expr("first(spans) FILTER (WHERE NOT only_later) AS spans"),
        F.expr("first(spans) FILTER (WHERE only_later) AS later_spans"),
    )


def _merge(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per key."""
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*key_cols, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
