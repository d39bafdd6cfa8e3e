"""Exact Jaccard similarity self-join with prefix and positional filtering (Xiao et al., 2008).

Each set's tokens are sorted by ascending frequency. Similar sets overlap enough that their first shared
tokens fall within a prefix of both, so only the prefixes are joined. With a small vocabulary and a large
table every token is frequent, so token pairs are used as the join key (Wang, Li and Feng, 2012).
Each set also carries a 64-bit bitmap that filters out nearly all false positives inside the join,
before any pair is shuffled or stored (Sandes, Teodoro and Melo, 2020).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.functions.joins import lookup_join
from closeline.workspace import materialize

# The number of token pairs in a prefix is quadratic in the set size. Larger sets are joined on single tokens.
MAX_PAIRED_SIZE = 64

# Each token flips one bit. Shared tokens cancel out, so the Hamming distance between two bitmaps
# is a lower bound on the size of their sets' symmetric difference.
_BITMAP_EXPR = "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, int(xxhash64(token) & 63)))"

_PASSTHROUGH_COLUMNS = ("id", "size", "bitmap")


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, max_paired_size: int = MAX_PAIRED_SIZE
) -> DataFrame:
    """Return `id`, `other_id` and `similarity` for all pairs with a Jaccard similarity of at least `threshold`.

    `sets` must have a unique `id` and an array of distinct `tokens`. It is scanned twice and should be file-backed.
    Every matching pair is returned exactly once, regardless of `max_paired_size`. Empty sets never match.
    """
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    candidates = materialize(
        find_candidate_pairs(sorted_sets, threshold, max_paired_size)
    )
    other_sets = sorted_sets.selectExpr("id AS other_id", "tokens AS other_tokens")
    return (
        lookup_join(lookup_join(candidates, sorted_sets, "id"), other_sets, "other_id")
        .selectExpr(
            "id",
            "other_id",
            "bigint(size(array_intersect(tokens, other_tokens))) AS shared",
            "size(tokens) + size(other_tokens) - shared AS in_either",
        )
        .filter(f"shared >= {_ceil_fraction('in_either', threshold)}")
        .selectExpr("id", "other_id", "shared / in_either AS similarity")
    )


def find_candidate_pairs(
    sorted_sets: DataFrame, threshold: Fraction, max_paired_size: int = MAX_PAIRED_SIZE
) -> DataFrame:
    """Return the pairs that pass the prefix, positional and bitmap filters. `tokens` must share one global order."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # Minimum overlap with an equal or larger set, and with any set. The latter is also the minimum size of a match.
    overlap_ratio = 2 * threshold / (1 + threshold)
    min_overlap_larger = _ceil_fraction("size", overlap_ratio)
    min_overlap_any = _ceil_fraction("size", threshold)
    sets = sorted_sets.selectExpr(
        "id", "tokens", "bigint(size(tokens)) AS size", f"{_BITMAP_EXPR} AS bitmap"
    )

    # The smaller set determines whether to join on token pairs or single tokens, so the larger side must cover both.
    use_token_pairs = F.expr(f"{min_overlap_larger} >= 2 AND size <= {max_paired_size}")
    smaller_side = union_by_name(
        [
            _token_pair_signatures(sets.filter(use_token_pairs), min_overlap_larger),
            _single_token_signatures(sets.filter(~use_token_pairs), min_overlap_larger),
        ]
    )
    larger_side = union_by_name(
        [
            _token_pair_signatures(
                sets.filter(f"{min_overlap_any} <= {max_paired_size}"), min_overlap_any
            ),
            _single_token_signatures(
                sets.filter(
                    f"{_ceil_fraction(min_overlap_any, overlap_ratio)} < 2 OR size > {max_paired_size}"
                ),
                min_overlap_any,
            ),
        ]
    ).selectExpr(
        "signature",
        *[f"{name} AS other_{name}" for name in (*_PASSTHROUGH_COLUMNS, "room")],
    )
    required_overlap = _ceil_fraction("size + other_size", threshold / (1 + threshold))
    return (
        lookup_join(larger_side, smaller_side, "signature")
        .filter("size < other_size OR size = other_size AND id < other_id")
        .filter(f"least(room, other_room) >= {required_overlap}")
        .filter(
            f"bit_count(bitmap ^ other_bitmap) <= size + other_size - 2 * {required_overlap}"
        )
        .select("id", "other_id")
        .distinct()
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    frequencies = materialize(tokens.groupBy("token").count())
    grouped = lookup_join(tokens, frequencies, "token").groupBy("id")
    return grouped.agg(
        F.expr("sort_array(collect_list(struct(count, token))).token AS tokens")
    )


def _single_token_signatures(sets: DataFrame, min_overlap: str) -> DataFrame:
    """Emit a signature per prefix token. `room` is the maximum overlap if it is the first shared token."""
    prefix_tokens = sets.selectExpr(
        *_PASSTHROUGH_COLUMNS,
        f"posexplode(slice(tokens, 1, size - {min_overlap} + 1)) AS (at, token)",
    )
    return prefix_tokens.selectExpr(
        *_PASSTHROUGH_COLUMNS, "xxhash64(token) AS signature", "size - at AS room"
    )


def _token_pair_signatures(sets: DataFrame, min_overlap: str) -> DataFrame:
    """Emit a signature per prefix token pair. `room` is the maximum overlap if they are the first shared tokens."""
    return (
        sets.selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size - {min_overlap} + 2)) AS (at, token)",
        )
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "at",
            "token",
            "explode(slice(tokens, 1, at)) AS earlier",
        )
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "xxhash64(earlier, token) AS signature",
            "size - at + 1 AS room",
        )
    )


def _ceil_fraction(count_expr: str, fraction: Fraction) -> str:
    """Build a SQL expression for `ceil(count_expr * fraction)` using integer arithmetic."""
    return f"((({count_expr}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"
