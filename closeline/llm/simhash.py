"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the distance
threshold must nearly match in some segment, so it is enough to probe a small Hamming ball around every
segment and verify the full distance of each candidate. No pair within the threshold is missed.
"""

import math
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeline.functions.joins import lookup_join
from closeline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from closeline.llm.batches import make_arrow_udf
from closeline.llm.components import connected_components, build_spanning_edges
from closeline.llm.hashing import xxh64
from closeline.llm.rows import Materializer, origin, scratch_tables, unique_column_name
from closeline.llm.texts import Texts, Words
from closeline.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Larger buckets are salted into pages of about this many fingerprints, which spreads skew across tasks.
PAGE_SIZE = 256

# Shuffling and joining one probe costs about as much as verifying this many fingerprints.
PROBE_COST = 30


def assign_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a long) and `component_id` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits; `component_id` is
    the smallest `doc_id` in the connected component. Fingerprints are deduplicated before the search.

    Texts are never truncated. Null texts and texts without words have fingerprint 0 and are matched like
    any other. Duplicate rows are preserved, and rows with a null id join a component but never supply its
    id. Other columns are ignored, and empty input returns no rows. The search runs eagerly.
    """
    with scratch_tables(documents.sparkSession) as store:
        members_df = _assign_components(documents, shingle_words, max_distance, store)
        component_ids_df = store(
            members_df.groupBy("root").agg(F.min("origin.doc_id").alias("component_id"))
        )
        return materialize(
            lookup_join(members_df, component_ids_df, "root").select(
                "origin.doc_id", "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `assign_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties between different texts are
    broken by checksum, and ties between rows with the same id and text are broken arbitrarily.
    """
    join_key = unique_column_name(documents, "origin")
    with scratch_tables(documents.sparkSession) as store:
        members_df = _assign_components(documents, shingle_words, max_distance, store)
        min_origin = F.min(F.struct(F.isnull("origin.doc_id"), "origin"))["origin"]
        canonical_df = materialize(
            members_df.groupBy("root").agg(min_origin.alias(join_key)).select(join_key)
        )
    # Match the stored key's type exactly, so the join needs no cast and can reuse the dropDuplicates shuffle.
    keyed_df = documents.withColumn(
        join_key, origin().cast(canonical_df.schema[join_key].dataType)
    )
    return (
        keyed_df.dropDuplicates([join_key])
        .join(canonical_df.hint("merge"), join_key)
        .drop(join_key)
    )


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits set in the XXH64 of more than half its shingles, counting duplicates.

    A shingle is `shingle_words` words, or all words of a shorter text, joined by spaces with A-Z lowercased.
    """
    words = Words.of(Texts.of(column))
    word_bytes, word_offsets = words.spelled
    normalized_bytes = np.frombuffer(
        np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes().lower(), np.uint8
    )
    word_starts = word_offsets + np.arange(len(word_offsets))

    n_words = np.diff(words.offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    offsets = lengths_to_offsets(n_shingles)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingle_ends = (
        shingle_starts + np.minimum(n_words, shingle_words)[parent_indices(offsets)]
    )
    hashes = xxh64(
        normalized_bytes,
        word_starts[shingle_starts],
        word_starts[shingle_ends] - 1,
        SEED,
    )

    result = np.zeros(len(column), np.int64)
    for bit in range(FINGERPRINT_BITS // 2):
        # Count two bit positions per sum, one in each 32-bit half of the integer.
        bit_counts = segment_sums(hashes >> bit & 0x1_0000_0001, offsets)
        result |= (2 * (bit_counts & 0xFFFF_FFFF) > n_shingles).astype(np.int64) << bit
        result |= (2 * (bit_counts >> 32) > n_shingles).astype(np.int64) << bit + 32
    return pa.array(result)


class Segment(NamedTuple):
    """A fingerprint slice of `width` bits starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(self.width, n_flips) for n_flips in range(self.radius + 1))

    def ball(self) -> Column:
        """Return an array of all XOR masks that flip at most `radius` bits."""
        subsets = (
            bits
            for n_flips in range(self.radius + 1)
            for bits in combinations(range(self.width), n_flips)
        )
        masks = (f"{sum(1 << bit for bit in bits)}L" for bits in subsets)
        return F.expr(f"array({', '.join(masks)})")

    def bucket(self, fingerprint_column: str) -> Column:
        """Return the bucket key: the segment's value tagged with its position, so all tables share one key space."""
        return F.expr(
            f"(shiftrightunsigned({fingerprint_column}, {self.shift}) & {2**self.width - 1}) + {self.shift << 32}"
        )


def build_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Split the fingerprint into evenly sized segments.

    The sum of `radius + 1` exceeds `max_distance`, so any pair within that distance matches in some segment.
    """
    bounds = [FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    segments = [
        Segment(
            bounds[i],
            bounds[i + 1] - bounds[i],
            (max_distance + 1 + i) // n_segments - 1,
        )
        for i in range(n_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost.

    Wider segments need more probes but have smaller buckets, so they pay off as the corpus grows.
    Segments are never narrower than radius 1 requires, as similar texts would skew into too few buckets.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            segment.ball_size() * (PROBE_COST + n_fingerprints / 2**segment.width)
            for segment in segments
        )

    return min(
        (
            build_segments(n_segments, max_distance)
            for n_segments in range(2, max(max_distance // 2, 1) + 2)
        ),
        key=estimate_cost,
    )


def find_near_duplicate_edges(
    nodes: DataFrame,
    segments: list[Segment],
    max_distance: int,
    store: Materializer,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Apply `build_spanning_edges` to all pairs of the distinct fingerprints in `node` within `max_distance`."""
    entries_df = nodes.select(
        "node",
        F.explode(F.array(*[segment.bucket("node") for segment in segments])).alias(
            "bucket"
        ),
    )
    skewed_buckets_df = store(
        entries_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / page_size).alias("pages"))
        .filter("pages > 1")
    )
    index_df = store(
        lookup_join(entries_df, skewed_buckets_df, "bucket", "left")
        .groupBy("bucket", F.expr("pmod(xxhash64(node), coalesce(pages, 1)) AS page"))
        .agg(F.collect_list("node").alias("entries"))
    )

    hamming_balls = [
        F.struct(segment.bucket("node").alias("home"), segment.ball().alias("ball"))
        for segment in segments
    ]
    probes_df = (
        nodes.select("node", F.inline(F.array(*hamming_balls)))
        .selectExpr("node", "home", "explode(ball) AS flips")
        .selectExpr("node", "home", "home ^ flips AS bucket")
        # Probe each pair of buckets in one direction only, from the higher key to the lower.
        .filter("bucket <= home")
    )
    paged_probes_df = lookup_join(
        probes_df, skewed_buckets_df, "bucket", "left"
    ).selectExpr(
        "node", "bucket", "explode(sequence(0, coalesce(pages, 1) - 1)) AS page"
    )
    is_within_distance = (
        f"other -> bit_count(other ^ node) BETWEEN 1 AND {max_distance}"
    )
    matches_df = paged_probes_df.join(index_df, ["bucket", "page"]).filter(
        f"exists(entries, {is_within_distance})"
    )
    return build_spanning_edges(
        matches_df.selectExpr(
            "node", f"filter(entries, {is_within_distance}) AS neighbours"
        ),
        store,
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, store: Materializer
) -> DataFrame:
    """Return each row's `origin`, `fingerprint` and `root`, the smallest fingerprint in its component."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 31"
        )
    fingerprint_udf = make_arrow_udf(
        documents.sparkSession,
        partial(fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints_df = store(
        documents.select(
            origin().alias("origin"), fingerprint_udf("text").alias("node")
        )
    )
    nodes_df = store(fingerprints_df.select("node").distinct())
    edges_df = find_near_duplicate_edges(
        nodes_df, choose_segments(nodes_df.count(), max_distance), max_distance, store
    )
    components_df = lookup_join(
        fingerprints_df, connected_components(edges_df, store), "node", "left"
    )
    return store(
        components_df.selectExpr(
            "origin", "node AS fingerprint", "coalesce(root, node) AS root"
        )
    )
