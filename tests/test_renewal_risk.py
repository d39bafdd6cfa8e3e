import random
from collections import Counter
from datetime import date
from math import comb

import numpy as np
import pytest

from closeline import Books, reports
from closeline.models import renewal_risk
from closeline.periods import DEFAULT_CLOSE
from tests.comparing import collect_sorted
from tests.sample_books import REGIONS

CHURN_RATE_BY_SEGMENT = {"Enterprise": 0.018, "Mid-Market": 0.04}


def make_contract_tables(contracts: list[tuple]) -> dict:
    """Build customer and subscription rows from (segment, renewal month, region, ending MRR) tuples."""
    keyed_contracts = [
        (f"C{index}", *contract) for index, contract in enumerate(contracts)
    ]
    return {
        "customers": [
            {"customer_id": key, "segment": segment, "renewal_month": month}
            for key, segment, month, *_ in keyed_contracts
        ],
        "subscriptions": [
            {"customer_id": key, "region_id": region, "ending_mrr_usd": mrr}
            for key, *_, region, mrr in keyed_contracts
        ],
    }


def count_renewals(renewal_month: int | None, month: date) -> int:
    return sum(
        date(2026, 6, 1) < date(year, renewal_month, 1) <= month
        for year in (2026, 2027)
        if renewal_month
    )


def assert_quantiles(row, totals: np.ndarray, probabilities: np.ndarray) -> None:
    assert row.expected_arr == pytest.approx(totals @ probabilities, rel=1e-9)
    for quantile, estimate in ((0.05, row.p05_arr), (0.95, row.p95_arr)):
        assert probabilities[totals < estimate + 1].sum() >= quantile - 0.02
        assert probabilities[totals < estimate - 1].sum() <= quantile + 0.02


def test_arr_range_matches_exact_distribution_regardless_of_row_order(
    spark, shuffling_spark, source
):
    rng = random.Random(3)
    contracts = [
        (
            rng.choice([*CHURN_RATE_BY_SEGMENT, "SMB", None]),
            rng.choice([None, 1, 6, 7, 9, 12]),
            region,
            3**exponent + 0.01,
        )
        for exponent, region in enumerate(["R10"] * 6 + ["R20", "r10", None])
    ]
    tables = make_contract_tables(contracts)
    tables["subscriptions"] += [
        {"customer_id": "C0", "ending_mrr_usd": 10**6, "loaded_at": "2026-06-30"},
        {"customer_id": "not on file", "ending_mrr_usd": 5},
        tables["subscriptions"][1],
    ]
    actual = reports.arr_renewal_risk_range(spark, source(**tables)).collect()
    assert Counter(row.region_id for row in actual) == dict.fromkeys(
        ["R10", "R20", "Unknown", "ALL"], 18
    )
    for row in actual:
        region_contracts = [
            contract
            for contract in contracts
            if row.region_id
            in ("ALL", contract[2] if contract[2] in REGIONS else "Unknown")
        ]
        totals, probabilities = np.zeros(1), np.ones(1)
        for segment, renewal_month, _, mrr in region_contracts:
            renewal_count = count_renewals(renewal_month, row.month_start)
            retention_prob = (
                1 - CHURN_RATE_BY_SEGMENT.get(segment, 0.07)
            ) ** renewal_count
            totals = np.r_[totals, totals + 12 * mrr * 1.03**renewal_count]
            probabilities = np.r_[
                probabilities * (1 - retention_prob), probabilities * retention_prob
            ]
        assert float(row.starting_arr_usd) == pytest.approx(
            sum(12 * contract[3] for contract in region_contracts)
        )
        assert_quantiles(row, totals, probabilities)

    reversed_source_dir = source(**{name: rows[::-1] for name, rows in tables.items()})
    assert sorted(
        reports.arr_renewal_risk_range(shuffling_spark, reversed_source_dir).collect()
    ) == sorted(actual)


def test_customers_outside_top_n_are_approximated_by_mean_and_variance(spark, source):
    n = 1000
    books = Books.open(
        spark,
        source(
            **make_contract_tables(
                [("SMB", 8, "R10", 50)] * n + [("SMB", 8, "R10", 5000)]
            )
        ),
    )
    for row in renewal_risk.forecast_arr_range(
        books, DEFAULT_CLOSE, largest_per_lane=25
    ).collect():
        renewal_count = count_renewals(8, row.month_start)
        retention_prob = 0.93**renewal_count
        binomial_pmf = np.array(
            [
                comb(n, k) * retention_prob**k * (1 - retention_prob) ** (n - k)
                for k in range(n + 1)
            ]
        )
        totals = (
            12
            * 1.03**renewal_count
            * np.r_[50 * np.arange(n + 1), 50 * np.arange(n + 1) + 5000]
        )
        assert_quantiles(
            row,
            totals,
            np.r_[binomial_pmf * (1 - retention_prob), binomial_pmf * retention_prob],
        )


def test_arr_is_constant_without_renewals_and_excludes_zero_or_null_mrr(spark, source):
    source_dir = source(
        **make_contract_tables(
            [("SMB", 13, "R10", 10), ("SMB", 7, "R20", 0), ("SMB", 7, "R20", None)]
        )
    )
    result_df = (
        reports.arr_renewal_risk_range(spark, source_dir).drop("month_start").distinct()
    )
    assert collect_sorted(result_df) == [
        ("ALL", 120, 120, 120, 120),
        ("R10", 120, 120, 120, 120),
    ]
