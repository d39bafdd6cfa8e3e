import random
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise
from statistics import median_low

import pytest

from closeline import Books, crosscheck, reports
from closeline.functions.segmentation import segment_by_level
from closeline.operators import change_points
from closeline.periods import add_months
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted


def score_segmentation(values: list, boundaries: tuple, penalty: int) -> tuple:
    abs_diffs = [abs(after - before) for before, after in pairwise(values)] or [0]
    segments = [values[start:stop] for start, stop in pairwise(boundaries)]
    l1_cost = sum(
        abs(value - level)
        for segment in segments
        for level in [median_low(segment)]
        for value in segment
    )
    return (
        l1_cost + penalty * median_low(abs_diffs) * (len(segments) - 1),
        len(segments),
        boundaries,
    )


def segment_brute_force(values: list, penalty: int, min_length: int) -> tuple:
    n = len(values)
    candidates = [
        (0, *splits, n)
        for count in range(n)
        for splits in combinations(range(1, n), count)
    ]
    feasible = [
        candidate
        for candidate in candidates
        if all(stop - start >= min_length for start, stop in pairwise(candidate))
    ]
    return min(
        feasible or [(0, n)],
        key=lambda candidate: score_segmentation(values, candidate, penalty),
    )


def segment_without_pruning(values: list) -> tuple:
    best = {0: (0,)}
    for stop in range(2, len(values) + 1):
        candidates = [
            (*boundaries, stop)
            for start, boundaries in best.items()
            if stop - start >= 2
        ]
        best[stop] = min(
            candidates, key=lambda candidate: score_segmentation(values, candidate, 4)
        )
    return best.get(len(values), (0, 1))


def describe_segments(times: list, values: list, boundaries: tuple) -> list[tuple]:
    levels = [median_low(values[start:stop]) for start, stop in pairwise(boundaries)]
    changes = [None, *(after - before for before, after in pairwise(levels))]
    spans = [
        (times[start], times[stop - 1], stop - start)
        for start, stop in pairwise(boundaries)
    ]
    return [
        (*span, level, change) for span, level, change in zip(spans, levels, changes)
    ]


@pytest.mark.parametrize(("penalty", "min_length"), [(4, 2), (1, 2), (0, 3), (1, 1)])
def test_pruned_segmentation_matches_brute_force(spark, penalty, min_length):
    rng = random.Random(penalty + min_length)

    def generate_series() -> list[int]:
        runs = [
            (rng.choice([-9, 0, 1, 5]), rng.randint(1, 4))
            for _ in range(rng.randint(1, 5))
        ]
        return [
            level + rng.choice([0, 0, 1])
            for level, length in runs
            for _ in range(length)
        ][:10]

    cases = [generate_series() for _ in range(300)]
    points = [
        (case, time, value)
        for case, values in enumerate(cases)
        for time, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(points, len(points)), "id int, moment int, value int"
    )
    expected = [
        (case, *segment)
        for case, values in enumerate(cases)
        for segment in describe_segments(
            range(len(values)), values, segment_brute_force(values, penalty, min_length)
        )
    ]
    assert_same_rows(
        segment_by_level(df, ["id"], "moment", "value", penalty, min_length).collect(),
        expected,
    )


def test_detects_sustained_level_shift_and_ignores_single_spike(spark, source):
    hosting_costs = [100, 101, 99, 100, 900, 101, 100, 99, 140, 141, 139, 140]
    ledger = [
        {
            "month_start": add_months(date(2025, 1, 1), month),
            "account_id": account,
            "amount_usd": amount,
        }
        for month, cost in enumerate(hosting_costs)
        for account, amount in (
            ("A4000", 1000),
            ("A4010", 500 * month),
            ("A5110", cost),
        )
    ]
    assert collect_sorted(
        reports.cost_change_points(spark, source(ledger=ledger)).filter(
            "region_id = 'R10'"
        )
    ) == [
        ("A5110", "R10", "2025-01-01", "2025-08-01", 8, 0.1, None),
        ("A5110", "R10", "2025-09-01", "2025-12-01", 4, 0.14, 0.04),
    ]


def test_shift_impact_is_computed_over_its_segment_months(spark, source):
    months = [add_months(date(2025, 1, 1), month) for month in range(9)]
    hosting_costs = {
        "R10": [100] * 3 + [140] * 3 + [120] * 3,
        "R20": [100] * 4 + [110] * 5,
    }
    ledger = [
        {
            "month_start": month,
            "region_id": region,
            "account_id": account,
            "amount_usd": amount,
        }
        for region, costs in hosting_costs.items()
        for month, cost in zip(months, costs)
        for account, amount in (("A4000", 1000), ("A5110", cost))
    ]
    hours = [
        {"month_start": month, "billable_hours": billed}
        for month, billed in zip(months, [80] * 7 + [60] * 2)
    ]
    source_dir = source(
        ledger=ledger,
        utilization=[{**row, "available_hours": 100} for row in hours],
        project_financials=[
            {**row, "revenue_usd": 150 * row["billable_hours"]} for row in hours
        ],
    )
    impacts_df = reports.cost_shift_impacts(spark, source_dir).filter(
        "region_id = 'R10'"
    )
    assert collect_sorted(
        impacts_df, "metric", "first_month", *impacts_df.columns[-4:]
    ) == [
        ("A5110", "2025-04-01", False, 2, -120, -480),
        ("A5110", "2025-07-01", True, 1, 60, 240),
        ("utilization", "2025-08-01", True, 1, -40 * 150, -240 * 150),
    ]


def test_ratios_match_reference_sql_with_near_zero_revenue(shuffling_spark, source):
    tables = generate_edge_case_rows(seed=3)
    tables["ledger"] += [
        {"entry_id": 10**9, "month_start": "2019-01-01", "amount_usd": "0.03"},
        {
            "entry_id": 10**9 + 1,
            "month_start": "2019-01-01",
            "account_id": "A7010",
            "amount_usd": -2 * 10**13,
        },
    ]
    source_dir = source(**tables)
    expected = (
        connect_duckdb(source_dir)
        .sql(crosscheck.load_query("monthly_cost_ratios"))
        .fetchall()
    )
    assert_same_rows(
        change_points.compute_monthly_ratios(
            Books.open(shuffling_spark, source_dir)
        ).collect(),
        expected,
    )


def test_report_matches_unpruned_search_on_realistic_data(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    series = defaultdict(list)
    expected = []
    for metric, region, month, ratio in (
        connect_duckdb(source_dir)
        .sql(crosscheck.load_query("monthly_cost_ratios"))
        .fetchall()
    ):
        series[metric, region].append((month, ratio))
    for key, points in series.items():
        months, values = zip(*sorted(points))
        expected += [
            (*key, *segment)
            for segment in describe_segments(
                months, values, segment_without_pruning(values)
            )
        ]
    assert_same_rows(reports.cost_change_points(spark, source_dir).collect(), expected)


def test_costs_without_revenue_have_no_series(spark, source):
    assert reports.cost_change_points(
        spark, source(ledger=[{"account_id": "A7010", "amount_usd": 5}])
    ).isEmpty()
