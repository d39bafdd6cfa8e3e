from datetime import date

import pytest

from closeline import cli, reports
from closeline.periods import Close, FiscalCalendar, Period, add_months
from closeline.plans import derivations
from closeline.sources.stored import StoredTable
from tests.comparing import collect_values, collect_sorted

# The fiscal year runs from April 2025 to March 2026, so the open months span two calendar years.
NOVEMBER_CLOSE = Close(date(2025, 11, 30), calendar=FiscalCalendar(4))
AMOUNTS_BY_MONTH = {
    "2025-03-01": 1,
    "2025-04-01": 20,
    "2025-11-01": 300,
    "2026-03-01": 4000,
    "2026-04-01": 50000,
}
LEDGER_ROWS = [
    {"month_start": month, "amount_usd": amount}
    for month, amount in AMOUNTS_BY_MONTH.items()
]


@pytest.mark.parametrize("first_month", range(1, 13))
def test_fiscal_year_is_labeled_by_end_year_and_has_four_quarters(first_month):
    calendar = FiscalCalendar(first_month)
    year = calendar.year(2026)
    assert (year.first.month, year.last.year, year.months) == (first_month, 2026, 12)
    months = [add_months(year.first, offset) for offset in range(-1, 13)]
    assert [calendar.year_of(month) for month in months] == [2025, *[2026] * 12, 2027]
    assert [calendar.quarter_of(month) for month in months] == [
        4,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


@pytest.mark.parametrize("first_month", [0, 13])
def test_rejects_invalid_first_month(first_month):
    with pytest.raises(ValueError, match="month 1 to 12"):
        FiscalCalendar(first_month)


def test_close_splits_fiscal_year_into_ytd_and_remaining_months():
    assert NOVEMBER_CLOSE.fiscal_year == 2026
    assert NOVEMBER_CLOSE.year_to_date == Period(date(2025, 4, 1), date(2025, 11, 1))
    assert NOVEMBER_CLOSE.rest_of_year == Period(date(2025, 12, 1), date(2026, 3, 1))
    assert (
        Close(date(2026, 3, 31), calendar=NOVEMBER_CLOSE.calendar).rest_of_year.months
        == 0
    )


def test_period_pnl_aggregates_by_fiscal_year_half_and_quarter(spark, source):
    february_start_close = Close(NOVEMBER_CLOSE.day, calendar=FiscalCalendar(2))
    pnl_df = reports.report_period_pnl(
        spark, source(ledger=LEDGER_ROWS), february_start_close
    )
    assert collect_sorted(
        pnl_df, "period_type", "period_start", "months_present", "total_revenue_usd"
    ) == [
        ("Half", "2025-02-01", 2, 21),
        ("Half", "2025-08-01", 1, 300),
        ("Half", "2026-02-01", 2, 54000),
        ("Quarter", "2025-02-01", 2, 21),
        ("Quarter", "2025-11-01", 1, 300),
        ("Quarter", "2026-02-01", 2, 54000),
        ("Year", "2025-02-01", 3, 321),
        ("Year", "2026-02-01", 2, 54000),
    ]


def test_revenue_mix_aggregates_by_fiscal_year(spark, source):
    yearly_df = reports.report_revenue_mix(
        spark, source(ledger=LEDGER_ROWS), NOVEMBER_CLOSE
    ).filter("period_type = 'Year'")
    expected = [("2024-04-01", 1), ("2025-04-01", 4320), ("2026-04-01", 50000)]
    assert collect_sorted(yearly_df, "period_start", "total_revenue_usd") == expected


def test_ytd_totals_reset_at_fiscal_year_start(spark, source):
    source_dir = source(ledger=LEDGER_ROWS)
    ytd_by_month = dict(
        collect_values(
            reports.pnl_trailing_trends(spark, source_dir, NOVEMBER_CLOSE),
            "month_start",
            "ytd_usd",
        )
    )
    assert [
        ytd_by_month[month] for month in ("2025-03-01", "2025-04-01", "2025-11-01")
    ] == [1, 20, 320]
    assert (
        sum(
            collect_values(
                reports.variance_ytd(spark, source_dir, NOVEMBER_CLOSE),
                "actual_ytd_usd",
            )
        )
        == 320
    )


def test_budget_uses_prior_fiscal_year_as_baseline(spark, source, tmp_path):
    budget_df = derivations.build_budget(
        spark, source(ledger=LEDGER_ROWS), str(tmp_path), NOVEMBER_CLOSE
    )
    assert collect_values(
        budget_df, "plan_version", "month_start", "prior_year_usd"
    ) == [("FY2026 Budget", "2026-03-01", 1)]


def test_salary_increases_in_next_fiscal_year_and_is_projected_to_year_end(
    spark, source
):
    source_dir = source(
        headcount=[{"month_start": "2025-11-01", "monthly_base_salary_usd": 1000}]
    )
    salaries = collect_sorted(
        reports.derive_personnel_cost(spark, source_dir, NOVEMBER_CLOSE),
        "month_start",
        "monthly_base_salary_usd",
    )
    assert (salaries[0][0], salaries[-1][0]) == ("2025-12-01", "2027-03-01")
    assert [salary > 1000 for _, salary in salaries] == [False] * 4 + [True] * 12


def test_committed_revenue_ends_at_renewal_in_next_calendar_year(spark, source):
    renewals = {"C1": (1, 100), "C2": (11, 20), "C3": (13, 3)}
    source_dir = source(
        customers=[
            {"customer_id": customer_id, "renewal_month": month}
            for customer_id, (month, _) in renewals.items()
        ],
        subscriptions=[
            {
                "customer_id": customer_id,
                "month_start": "2025-11-01",
                "ending_mrr_usd": mrr,
            }
            for customer_id, (_, mrr) in renewals.items()
        ],
    )
    coverage_df = reports.forecast_revenue_coverage(
        spark, source_dir, NOVEMBER_CLOSE
    ).filter("committed_usd != 0")
    expected = [
        ("2025-12-01", 123),
        ("2026-01-01", 23),
        ("2026-02-01", 23),
        ("2026-03-01", 23),
    ]
    assert collect_sorted(coverage_df, "month_start", "committed_usd") == expected


def test_cli_accepts_fiscal_year_start_month(spark, source, tmp_path):
    source_dir = source(
        ledger=LEDGER_ROWS,
        plan=[{"month_start": month, "amount_usd": 200} for month in AMOUNTS_BY_MONTH],
    )
    cli.main(
        f"build_forecast --source {source_dir} --close 2025-11-30 --year-starts 4 --output {tmp_path}".split()
    )
    forecast_df = StoredTable(spark, f"{tmp_path}/forecasts").read()
    assert collect_sorted(forecast_df, "plan_version", "month_start", "basis") == [
        ("Q3 Forecast", "2025-04-01", "Actual"),
        ("Q3 Forecast", "2025-11-01", "Actual"),
        ("Q3 Forecast", "2026-03-01", "Estimate"),
    ]
