import random
from collections import Counter
from decimal import Decimal
from functools import cache
from itertools import product

import pytest

from closeline import crosscheck, reports
from closeline.functions.lattice import with_slice_rank, find_largest_slices
from closeline.operators import variance
from closeline.periods import DEFAULT_CLOSE
from closeline.workspace import run_concurrently
from tests.comparing import connect_duckdb, collect_values, collect_sorted


def enumerate_splits(leaves: frozenset) -> list[list[frozenset]]:
    """Partition the leaves by each column with more than one distinct value. A leaf is a (*labels, amount) tuple."""
    columns = range(len(next(iter(leaves))) - 1)
    distinct_values = [{leaf[column] for leaf in leaves} for column in columns]
    return [
        [
            frozenset(leaf for leaf in leaves if leaf[column] == value)
            for value in distinct_values[column]
        ]
        for column in columns
        if len(distinct_values[column]) > 1
    ]


def merit(amounts) -> tuple:
    return sum(map(abs, amounts)), -len(amounts), sum(amount**2 for amount in amounts)


@cache
def all_drilldowns(leaves: frozenset) -> set[tuple]:
    """Return the absolute totals of the final slices for every possible drill-down."""
    drilldowns = {(abs(sum(leaf[-1] for leaf in leaves)),)}
    for partitions in enumerate_splits(leaves):
        drilldowns |= {
            tuple(sorted(sum(combination, ()), reverse=True))
            for combination in product(*map(all_drilldowns, partitions))
        }
    return drilldowns


@cache
def best_by_size(leaves: frozenset, count: int) -> dict[int, tuple]:
    """Recursively find the best totals for each slice count, for datasets too large for exhaustive search."""

    def select_best_per_size(candidates) -> dict[int, tuple]:
        return {
            len(candidate): candidate
            for candidate in sorted(candidates, key=merit)
            if len(candidate) <= count
        }

    candidates = [(), (sum(leaf[-1] for leaf in leaves),)]
    for partitions in enumerate_splits(leaves):
        acc = {0: ()}
        for partition in partitions:
            acc = select_best_per_size(
                a + b
                for a in acc.values()
                for b in best_by_size(partition, count).values()
            )
        candidates += acc.values()
    return select_best_per_size(candidates)


def assert_disjoint_slices(slices: list, leaves: list, amount_col: str) -> None:
    covered_leaves = []
    for row in slices:
        slice_leaves = [
            leaf
            for leaf in leaves
            if all(label in ("ALL", value) for label, value in zip(row, leaf[:-1]))
        ]
        assert (row.leaf_count, row[amount_col]) == (
            len(slice_leaves),
            sum(leaf[-1] for leaf in slice_leaves),
        )
        assert all(
            (label == "ALL") == (len(set(values)) > 1)
            for label, values in zip(row, list(zip(*slice_leaves))[:-1])
        )
        covered_leaves += slice_leaves
    assert len(covered_leaves) == len(set(covered_leaves))


def test_largest_slices_match_exhaustive_search(shuffling_spark):
    def assert_optimal_slices(seed: int) -> None:
        rng = random.Random(seed)
        count = [1, 2, 3, 4, 5, 20][seed]
        cells = rng.sample(list(product("abcd", "xy", "pq")), 11)
        leaves = [
            (*cell, Decimal(rng.choice([-5, -2, -1, 0, 1, 1, 2, 3]))) for cell in cells
        ]
        leaves_df = shuffling_spark.createDataFrame(
            leaves, "one string, two string, three string, amount decimal(18,2)"
        )
        slices = find_largest_slices(
            leaves_df, ["one", "two", "three"], "amount", count
        ).collect()
        candidates = (
            [total for total in totals[:count] if total]
            for totals in all_drilldowns(frozenset(leaves))
        )
        assert merit([row.amount for row in slices]) == max(map(merit, candidates))
        assert_disjoint_slices(slices, leaves, "amount")

    run_concurrently(shuffling_spark, assert_optimal_slices, range(6))


def test_regional_variance_is_rolled_up_and_offsetting_variances_are_not_netted(books):
    overspend_entries = [
        {
            "account_id": account,
            "department_id": department,
            "region_id": "R20",
            "amount_usd": 30,
        }
        for account, department in product(["A7010", "A7410"], ["D31", "D51"])
    ]
    offsetting_entries = [
        {"account_id": "A4000", "amount_usd": 170},
        {"account_id": "A4010", "amount_usd": 40},
    ]
    budget = [
        {"account_id": account, "amount_usd": 100} for account in ("A4000", "A4010")
    ]
    causes_df = variance.find_root_causes(
        books(ledger=overspend_entries + offsetting_entries, plan=budget),
        DEFAULT_CLOSE.year_to_date,
        3,
    )
    assert collect_values(
        causes_df,
        "region_id",
        "account_id",
        "leaf_count",
        "budget_ytd_usd",
        "favorable_variance_usd",
    ) == [
        ("R20", "ALL", 4, 0, -120),
        ("R10", "A4000", 1, 100, 70),
        ("R10", "A4010", 1, 100, -60),
    ]


def test_high_cardinality_column_is_fully_searched(spark):
    gap_expr = "CAST(IF(id % 2 = 0, id, -id) AS decimal(18,2)) AS gap"
    leaves_df = spark.range(5000).selectExpr("string(id) AS customer", gap_expr)
    assert sorted(
        collect_values(find_largest_slices(leaves_df, ["customer"], "gap", 3), "gap")
    ) == [-4999, -4997, 4998]
    with pytest.raises(ValueError):
        find_largest_slices(leaves_df, ["customer"], "gap", 0)


def test_root_causes_match_recursive_reference_on_realistic_data(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    lines_sql = crosscheck.load_query("year_to_date_lines")
    leaves_sql = f"SELECT * EXCLUDE (month_start, actual, budget, favorable), sum(favorable) FROM ({lines_sql}) GROUP BY ALL"
    leaves = connect_duckdb(source_dir).sql(leaves_sql).fetchall()
    causes = reports.variance_root_causes(spark, source_dir).collect()
    best_score = max(map(merit, best_by_size(frozenset(leaves), 10).values()))
    assert merit([row.favorable_variance_usd for row in causes]) == best_score
    assert best_score[0] >= sum(sorted(abs(leaf[-1]) for leaf in leaves)[-10:])
    assert_disjoint_slices(causes, leaves, "favorable_variance_usd")


def test_slice_rank_handles_values_equal_to_rollup_label(spark):
    rows = [
        ("ALL", "x", 50),
        ("ALL", "x", 40),
        ("b", "x", -30),
        ("b", "y", -30),
        ("c", "x", 1),
    ]
    df = spark.createDataFrame(rows, "one string, two string, gap int")
    assert collect_sorted(with_slice_rank(df, ["one", "two"], "gap", 2)) == [
        (1, "ALL", "x", 40),
        (1, "ALL", "x", 50),
        *[(2, "b", "ALL", -30)] * 2,
        (3, "Other", "Other", 1),
    ]


def test_root_causes_are_classified_by_monthly_pattern(books):
    overspend_by_account = {
        "A7010": [10] * 5,
        "A7210": [-1, -1, -90, -1],
        "A7410": [30, -30, 30, -30, 20],
        "A5110": [0, -2],
    }
    ledger = [
        {
            "account_id": account,
            "month_start": f"2026-0{month}-01",
            "amount_usd": amount,
        }
        for account, amounts in overspend_by_account.items()
        for month, amount in enumerate(amounts, start=1)
    ]
    trends_df = variance.compute_root_cause_trends(
        books(ledger=ledger), DEFAULT_CLOSE.year_to_date, 3
    )
    rows = collect_values(
        trends_df,
        "cause_rank",
        "account_id",
        "month_start",
        "cumulative_variance_usd",
        "pattern",
    )
    assert len(rows) == len(ledger)
    assert list({row[0]: row for row in rows}.values()) == [
        (1, "A7210", "2026-04-01", 93, "one_off"),
        (2, "A7010", "2026-05-01", -50, "recurring"),
        (3, "A7410", "2026-05-01", -20, "mixed"),
        (4, "Other", "2026-02-01", 2, "one_off"),
    ]


def test_trends_assign_every_line_to_one_cause_on_realistic_data(
    shuffling_spark, data_dir
):
    source_dir = f"{data_dir}/sf0.001"
    trends = reports.variance_cause_trends(shuffling_spark, source_dir).collect()
    causes = [
        row[:5]
        for row in reports.variance_root_causes(shuffling_spark, source_dir).collect()
    ]
    lines = connect_duckdb(source_dir).sql(crosscheck.load_query("year_to_date_lines"))
    expected = Counter()
    for *leaf, month, variance_usd in lines.select(
        "pnl_line", *variance.DRILL_COLUMNS, "month_start", "favorable"
    ).fetchall():
        matching_causes = [
            cause
            for cause in causes
            if all(label in ("ALL", value) for label, value in zip(cause, leaf))
        ]
        (cause,) = matching_causes or [("Other",) * 5]
        expected[(*cause, month)] += variance_usd
    assert {row[1:7]: row.favorable_variance_usd for row in trends} == dict(expected)
    assert list(dict.fromkeys(row[1:6] for row in trends))[:-1] == causes


def test_no_root_causes_when_actuals_match_budget(spark, source):
    assert reports.variance_root_causes(
        spark, source(ledger=[{"amount_usd": 5}], plan=[{"amount_usd": 5}])
    ).isEmpty()
    assert reports.variance_cause_trends(spark, source()).isEmpty()
