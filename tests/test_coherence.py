from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from closeline import reports
from closeline.models import coherence
from closeline.periods import DEFAULT_CLOSE
from closeline.plans.forecasts import reconcile_forecasts
from closeline.sources.stored import StoredTable
from tests.comparing import collect_sorted


def get_rollup_keys(leaf: tuple) -> list[tuple]:
    return list(product(*((value, "ALL") for value in leaf)))


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    forecast = reconcile_forecasts(spark, f"{data_dir}/sf0.01", output_dir).collect()
    return (
        forecast,
        StoredTable(spark, f"{output_dir}/forecast_accuracy").read().collect(),
    )


def test_reconciliation_matches_dense_weighted_least_squares(spark):
    rng, rows, expected = np.random.default_rng(1), [], {}
    for case in range(3):
        leaves = [
            leaf for leaf in product("abcde", "wxyz", "pqr") if rng.random() < 0.6
        ]
        nodes = sorted({node for leaf in leaves for node in get_rollup_keys(leaf)})
        summing_matrix = np.array(
            [[node in get_rollup_keys(leaf) for leaf in leaves] for node in nodes],
            float,
        )
        errors = 10 ** rng.uniform(0, 2 * case, len(nodes))
        base = (
            summing_matrix @ rng.normal(0, 1e4, len(leaves))
            + rng.normal(0, 50 * errors)
        ).round(2)
        solution = np.linalg.lstsq(summing_matrix / errors[:, None], base / errors)[0]
        rows += [
            (case, *node, float(amount), float(error))
            for node, amount, error in zip(nodes, base, errors)
        ]
        expected |= {(*leaf, case): amount for leaf, amount in zip(leaves, solution)}
    df = spark.createDataFrame(
        rows,
        "n int, a string, b string, c string, base_usd double, typical_error double",
    )
    actual = {
        row[:4]: float(row.reconciled_usd)
        for row in coherence.reconcile(df, "abc", ["n"]).collect()
    }
    assert len(actual) == len(rows)
    assert {leaf: actual[leaf] for leaf in expected} == pytest.approx(
        expected, abs=0.0051
    )


def test_reconciled_totals_exactly_equal_sum_of_leaves(stored):
    forecast, sums = stored[0], defaultdict(Counter)
    for row in (row for row in forecast if "ALL" not in row[:3]):
        for node in get_rollup_keys(row[:3]):
            sums[*node, row.month_start].update(
                base=row.base_usd, reconciled=row.reconciled_usd
            )
    assert {row[:4]: row.reconciled_usd for row in forecast} == {
        node: totals["reconciled"] for node, totals in sums.items()
    }
    assert any(abs(row.base_usd - sums[row[:4]]["base"]) > 1000 for row in forecast)


def test_leaf_base_forecasts_match_statistical_forecast(spark, data_dir, stored):
    base = {row[:4]: abs(row.base_usd) for row in stored[0]}
    statistical_rows = reports.statistical_forecast(
        spark, f"{data_dir}/sf0.01"
    ).collect()
    assert statistical_rows and all(
        base[row[:4]] == abs(row.predicted_usd) for row in statistical_rows
    )


def test_backtest_is_recorded_and_reconciliation_does_not_increase_error(stored):
    forecast, accuracy = stored
    assert len(accuracy) == 8 and {"company", "account, department, region"} < {
        row.level for row in accuracy
    }
    assert sum(row.forecasts for row in accuracy) == sum(
        row.run == "backtest" for row in forecast
    )
    assert sum(row.reconciled_error_usd for row in accuracy) <= sum(
        row.base_error_usd for row in accuracy
    )


def test_total_subtracts_costs_and_includes_series_started_this_year(books):
    months = [
        f"{year}-{month:02}-01" for year in (2025, 2026) for month in range(1, 13)
    ]
    flat_revenue = [{"month_start": month, "amount_usd": 100} for month in months]
    new_cost = [
        {"month_start": month, "account_id": "A7010", "amount_usd": 30}
        for month in months[15:]
    ]
    forecast_df = coherence.build_coherent_forecast(
        books(ledger=flat_revenue + new_cost), DEFAULT_CLOSE
    )
    company_df = forecast_df.filter(
        "account_id || department_id || region_id = 'ALLALLALL' AND month(month_start) IN (6, 7)"
    )
    june, july = collect_sorted(company_df, "run", "actual_usd", "reconciled_usd")
    assert june == ("backtest", 70, 100) and july == (
        "forecast",
        None,
        pytest.approx(70, abs=0.05),
    )


def test_empty_ledger_has_no_forecast(spark, source):
    assert reconcile_forecasts(spark, source()).isEmpty()
