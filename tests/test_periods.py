import inspect
from datetime import date

import pytest

from closeline.cli import REPORTS
from closeline.periods import Close, Period
from closeline.workspace import run_concurrently


def test_periods_are_derived_from_close_date():
    close = Close(date(2024, 2, 29), history_start=date(2021, 7, 1))
    assert close.year_to_date == Period(date(2024, 1, 1), date(2024, 2, 1))
    assert close.rest_of_year == Period(date(2024, 3, 1), date(2024, 12, 1))
    assert close.trailing() == Period(date(2023, 3, 1), date(2024, 2, 1))
    assert close.plan_year.year_before == Period(date(2023, 1, 1), date(2023, 12, 1))
    assert close.history(skip=12).first == date(2022, 7, 1)
    assert close.trailing(3).days == 91


def test_rest_of_year_is_empty_after_december_close():
    assert Close(date(2025, 12, 31)).rest_of_year.months == 0


@pytest.mark.parametrize("day", [date(2026, 6, 29), date(2022, 12, 31)])
def test_close_date_must_be_month_end_within_history(day):
    with pytest.raises(ValueError):
        Close(day)


@pytest.mark.parametrize(
    "day", [date(2023, 1, 31), date(2025, 12, 31)], ids=["first month", "year end"]
)
def test_dated_reports_run_at_calendar_boundaries(spark, data_dir, day):
    dated_reports = [
        report
        for report in REPORTS.values()
        if "close" in inspect.signature(report).parameters
    ]
    row_counts = run_concurrently(
        spark,
        lambda report: len(report(spark, f"{data_dir}/sf0.001", Close(day)).collect()),
        dated_reports,
    )
    empty_reports = {
        report.__name__ for report, count in zip(dated_reports, row_counts) if not count
    }
    assert not empty_reports & {
        "variance_ytd",
        "customer_ttm_ranking",
        "churn_risk_scores",
        "cash_collection_forecast",
    }
    assert (
        ("revenue_retention" in empty_reports)
        == ("statistical_forecast" in empty_reports)
        == (day.year == 2023)
    )
