"""Compare distributed joins, ranking and hierarchy traversal with their brute-force equivalents."""

import random
from collections import Counter
from itertools import accumulate, islice

import pytest
from pyspark.sql import functions as F

from closeline.functions.frames import create_literal_df
from closeline.functions.hierarchy import find_roots
from closeline.functions.joins import find_hot_keys, lookup_join, with_group_aggregates
from closeline.functions.ordering import with_neighbors, with_rank, with_running_total
from closeline.workspace import materialize
from tests.comparing import get_physical_plan, collect_values, collect_sorted


def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 1 and a third have a null key."""
    return spark.range(0, 3000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    df = skewed_rows(either_spark)
    lookup_df = either_spark.range(0, 2000).selectExpr("id AS key", "-id AS value")
    assert collect_sorted(lookup_join(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(shuffling_spark):
    lookup_df = shuffling_spark.range(0, 2000).selectExpr("id AS key")
    key_partitions = collect_values(
        lookup_join(skewed_rows(shuffling_spark), lookup_df, "key", "left").select(
            "key", F.spark_partition_id()
        )
    )
    for hot_key in (1, None):
        assert (
            max(
                Counter(
                    partition for key, partition in key_partitions if key == hot_key
                ).values()
            )
            < 1000
        )


def test_salted_join_returns_each_row_once_after_shuffle_output_loss(shuffling_spark):
    shuffled_df = skewed_rows(shuffling_spark).repartition("id")
    joined_df = lookup_join(
        shuffled_df,
        shuffling_spark.range(0, 2000).selectExpr("id AS key", "-id AS value"),
        "key",
        "left",
    )
    assert "_salt" in get_physical_plan(joined_df)
    row_iterator = joined_df.toLocalIterator()
    rows_before_loss = list(islice(row_iterator, 1500))
    map_output_tracker = shuffling_spark._jsc.sc().env().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(
        shuffling_spark.conf.get("spark.executor.id")
    )
    assert sorted(row.id for row in [*rows_before_loss, *row_iterator]) == list(
        range(3000)
    )


def test_find_hot_keys_returns_only_high_frequency_keys(shuffling_spark):
    hot_keys = find_hot_keys(skewed_rows(shuffling_spark), ["key"])
    assert list(hot_keys.shares.values()) == pytest.approx([1 / 3, 1 / 3], abs=0.15)
    assert not find_hot_keys(skewed_rows(shuffling_spark), ["id"])


def test_group_aggregates_use_window_unless_keys_are_hot(spark, shuffling_spark):
    windowed_df, joined_df = (
        with_group_aggregates(skewed_rows(session), ["key"], {"size": F.count("*")})
        for session in (spark, shuffling_spark)
    )
    expected = [
        (n, 1, 1000) if n % 3 == 0 else (n, n, 1) for n in range(3000) if n % 3 != 1
    ]
    assert (
        collect_sorted(windowed_df, "id", "key", "size")
        == collect_sorted(joined_df, "id", "key", "size")
        == expected
    )
    assert "Window" in get_physical_plan(
        windowed_df
    ) and "Window" not in get_physical_plan(joined_df)


def test_ranks_and_running_totals_continue_across_partitions(shuffling_spark):
    range_df = shuffling_spark.range(0, 1000, numPartitions=5)
    df = range_df.selectExpr("id", "IF(id % 3 = 0, 7, id * 37 % 101) AS amount")
    order_by = [F.desc("amount"), "id"]
    sorted_rows = sorted(collect_values(df), key=lambda row: (-row[1], row[0]))
    ids, amounts = zip(*sorted_rows)

    ranked_df = with_rank(df, order_by, "rank", total_of="amount")
    assert collect_sorted(ranked_df, "rank", "id", "grand_total") == [
        (n, id_, sum(amounts)) for n, id_ in enumerate(ids, 1)
    ]
    running_total_df = with_running_total(df, order_by, "amount")
    assert collect_sorted(running_total_df, "id", "running_total") == sorted(
        zip(ids, accumulate(amounts))
    )


def test_hot_key_neighbors_match_plain_window(spark, shuffling_spark):
    def make_versions_df(session):
        return skewed_rows(session).selectExpr(
            "coalesce(key, id % 700) AS key", "id", "nullif(id % 5, 0) AS value"
        )

    assert find_hot_keys(
        make_versions_df(shuffling_spark), ["key"]
    ) and not find_hot_keys(make_versions_df(spark), ["key"])
    range_partitioned_df, single_window_df = (
        with_neighbors(make_versions_df(session), ["key"], "id")
        for session in (shuffling_spark, spark)
    )
    assert collect_sorted(range_partitioned_df) == collect_sorted(single_window_df)


def walk_to_root(parents: dict, node):
    path = [node]
    while parents[path[-1]] in parents:
        parent = parents[path[-1]]
        if parent in path:
            return node, min(path[path.index(parent) :]), None, True
        path.append(parent)
    return node, path[-1], len(path) - 1, False


def test_find_roots_matches_sequential_traversal(either_spark):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 600)
    chain = ids[:150]
    cycle = ids[150:187]
    tail = ids[187:260]
    other_nodes = ids[260:]
    tail[0] = -1
    parents = {
        **dict(zip(chain, [*chain[1:], None])),
        **dict(zip(cycle, [*cycle[1:], cycle[0]])),
        **dict(zip(tail, [*tail[1:], cycle[5]])),
        **{
            node: rng.choice([*rng.choices(other_nodes, k=12), node, None, 99_999])
            for node in other_nodes
        },
    }
    nodes_df = materialize(
        create_literal_df(either_spark, parents.items(), "id int, parent int")
    )
    assert collect_sorted(find_roots(nodes_df, "id", "parent")) == sorted(
        walk_to_root(parents, node) for node in parents
    )
