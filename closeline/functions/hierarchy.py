"""Resolve the roots of parent-child hierarchies of any depth using pointer jumping, with cycle detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.functions.joins import fits_broadcast, lookup_join
from closeline.workspace import materialize

# Jumps against a broadcast table need no shuffle, so several can run in one iteration.
JUMPS_PER_BROADCAST = 3


def find_roots(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return `key_col`, `root`, `depth` and `circular` for each node. Node keys must be unique.

    The root is the node whose `parent_col` is null or missing from `nodes`, and `depth` is the number
    of edges to it. A path that enters a cycle is flagged `circular`, has the smallest key in the
    cycle as its root, and has a null depth.

    Each iteration extends every unresolved path with the path of its next node, so the number of
    iterations is logarithmic in the longest path. Resolved paths are not materialized again.
    `nodes` is scanned more than once and should be file-backed.
    """
    unresolved = nodes.selectExpr(
        f"{key_col} AS node",
        f"{key_col} AS reached",
        f"{key_col} AS lowest",
        f"{parent_col} AS next",
        "0L AS depth",
        "false AS circular",
    )
    resolved = []
    while True:
        resolved.append(unresolved.filter("next IS NULL"))
        unresolved = unresolved.filter("next IS NOT NULL")
        if unresolved.isEmpty():
            break
        paths = union_by_name([*resolved, unresolved]).selectExpr(
            "node AS next", "struct(reached, lowest, next, depth, circular) AS ahead"
        )
        unresolved = materialize(_advance_paths(unresolved, paths))
    return union_by_name(resolved).selectExpr(
        f"node AS {key_col}",
        "reached AS root",
        "IF(circular, NULL, depth) AS depth",
        "circular",
    )


def _advance_paths(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    if not fits_broadcast(unresolved):
        return _jump_pointers(lookup_join(unresolved, paths, "next", "left"))
    # Every jump targets a node that an unresolved path already points to, so at most one row per path is broadcast.
    jump_targets = F.broadcast(
        lookup_join(paths, unresolved.select("next"), "next", "left_semi")
    )
    for _ in range(JUMPS_PER_BROADCAST):
        unresolved = _jump_pointers(unresolved.join(jump_targets, "next", "left"))
    return unresolved


def _jump_pointers(joined_paths: DataFrame) -> DataFrame:
    # If a path and its continuation have the same minimum node, that node has been visited twice.
    # The traversal has then covered a full cycle, and that node is the cycle's minimum.
    cycle_detected = "lowest <=> ahead.lowest"
    return joined_paths.selectExpr(
        "node",
        f"IF({cycle_detected}, lowest, coalesce(ahead.reached, reached)) AS reached",
        "least(lowest, ahead.lowest) AS lowest",
        f"IF({cycle_detected}, NULL, ahead.next) AS next",
        "depth + coalesce(ahead.depth + 1, 0) AS depth",
        f"{cycle_detected} OR coalesce(ahead.circular, circular) AS circular",
    )
