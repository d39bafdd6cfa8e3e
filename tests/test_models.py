"""Test models against held-out outcomes, for data leakage, and on datasets with known results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closeline import Books, Close
from closeline.models import cash, churn, forecasting, late_payment, margin_regression
from closeline.operators import pnl, receivables
from closeline.periods import DEFAULT_CLOSE, add_months
from closeline.sources import schema
from closeline.sources.books import CODE_COLUMNS
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import connect_duckdb, collect_values, collect_sorted

YEAR_START = date(2026, 1, 1)


@pytest.fixture
def real(spark, data_dir) -> Books:
    return Books.open(spark, f"{data_dir}/sf0.1")


@pytest.fixture(params=["awkward", "empty"])
def hostile(request, books) -> Books:
    return (
        books(**generate_edge_case_rows(seed=7))
        if request.param == "awkward"
        else books()
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_beats_credit_tier_baseline(
    scores_df, dataset, label_col: str, score_col: str
) -> None:
    labeled_df = scores_df.dropna(subset=label_col).join(
        dataset.customers, "customer_id", "left"
    )
    labeled_df = labeled_df.select(label_col, score_col, "credit_risk_tier").toPandas()
    baseline_scores = labeled_df["credit_risk_tier"].map({"A": 0, "C": 2}).fillna(1)
    assert (
        compute_roc_auc(labeled_df[score_col], labeled_df[label_col])
        > compute_roc_auc(baseline_scores, labeled_df[label_col]) + 0.02
    )
    assert labeled_df[score_col].mean() == pytest.approx(
        labeled_df[label_col].mean(), abs=0.03
    )


def replace_table(original: Books, table: schema.Table, df) -> Books:
    return Books.of(
        original.spark,
        {**{t.name: original.table(t) for t in schema.TABLES}, table.name: df},
    )


@pytest.mark.parametrize("months_between_examples", [churn.MONTHS_BETWEEN_EXAMPLES, 1])
def test_churn_backtest_beats_credit_tier_baseline(real, months_between_examples):
    scores_df = churn.score_churn_risk(real, DEFAULT_CLOSE, months_between_examples)
    assert_beats_credit_tier_baseline(scores_df, real, "churned", "churn_probability")


def test_churn_backtest_does_not_leak_future_data(spark, data_dir):
    full_books = Books.open(spark, f"{data_dir}/sf0.01")
    masked_books = replace_table(
        full_books,
        schema.SUBSCRIPTIONS,
        full_books.subscriptions.where("month_start <= '2025-06-01'"),
    )
    masked_books = replace_table(
        masked_books,
        schema.CUSTOMERS,
        full_books.customers.withColumn("churn_month", F.lit(None)),
    )

    def run_backtest(dataset):
        scores_df = churn.score_churn_risk(dataset, DEFAULT_CLOSE).where(
            "as_of_month = '2025-06-01'"
        )
        return dict(collect_values(scores_df, "customer_id", "churn_probability"))

    assert run_backtest(masked_books) == pytest.approx(
        run_backtest(full_books), abs=1e-9
    )


def test_every_paying_customer_gets_a_churn_probability(hostile):
    ending_mrr = {}
    for row in sorted(
        hostile.subscriptions.dropna(subset="customer_id").collect(),
        key=lambda row: row.loaded_at,
    ):
        ending_mrr[row.month_start, row.customer_id] = max(row.ending_mrr_usd or 0, 0)
    backtest_month = date(2025, 6, 1)
    close_month = date(2026, 6, 1)
    expected = {
        (
            month,
            customer,
            12 * mrr,
            (
                ending_mrr.get((close_month, customer), 0) == 0
                if month == backtest_month
                else None
            ),
        )
        for (month, customer), mrr in ending_mrr.items()
        if mrr > 0 and month in (backtest_month, close_month)
    }
    scores = churn.score_churn_risk(hostile, DEFAULT_CLOSE).collect()
    assert {row[:4] for row in scores} == expected and len(scores) == len(expected)
    assert all(0 < row.churn_probability < 1 for row in scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_payment_scores_beat_credit_tier_baseline(spark, data_dir, scale):
    dataset = Books.open(spark, f"{data_dir}/{scale}")
    assert_beats_credit_tier_baseline(
        late_payment.score_late_payment_risk(dataset, YEAR_START),
        dataset,
        "paid_late",
        "late_probability",
    )


def test_late_payment_scores_do_not_leak_current_year_payments(spark, data_dir):
    full_books = Books.open(spark, f"{data_dir}/sf0.01")
    masked_columns = {
        name: F.lit(None)
        for name in (
            "amount_paid_usd",
            "outstanding_usd",
            "invoice_status",
            "days_to_pay",
        )
    }
    masked_columns["paid_date"] = F.expr(
        "IF(paid_date < '2026-01-01', paid_date, NULL)"
    )
    masked_books = replace_table(
        full_books, schema.INVOICES, full_books.invoices.withColumns(masked_columns)
    )

    def score_invoices(dataset):
        return dict(
            collect_values(
                late_payment.score_late_payment_risk(dataset, YEAR_START),
                "invoice_id",
                "late_probability",
            )
        )

    assert score_invoices(masked_books) == pytest.approx(
        score_invoices(full_books), abs=1e-9
    )


def test_every_current_year_invoice_gets_a_late_probability(hostile):
    latest_invoices = {
        row.invoice_id: row
        for row in sorted(hostile.invoices.collect(), key=lambda row: row.as_of_date)
    }

    def get_paid_late_label(row):
        if row.due_date and row.due_date < row.as_of_date:
            return row.paid_date is None or row.paid_date > row.due_date
        return None

    expected = sorted(
        (key, get_paid_late_label(row))
        for key, row in latest_invoices.items()
        if (row.issue_date or date.min) >= YEAR_START
    )
    scores = late_payment.score_late_payment_risk(hostile, YEAR_START).collect()
    assert sorted((row.invoice_id, row.paid_late) for row in scores) == expected
    assert all(0 < row.late_probability < 1 for row in scores)


def test_forecast_beats_seasonal_naive_baseline(real):
    prior_year_df = pnl.build_monthly_series(real, DEFAULT_CLOSE).withColumn(
        "month_start", F.add_months("month_start", 12)
    )
    backtest_df = forecasting.forecast_ledger(real, DEFAULT_CLOSE).join(
        prior_year_df, [*CODE_COLUMNS, "month_start"], "left"
    )
    model_error, baseline_error = backtest_df.selectExpr(
        "sum(abs(predicted_usd - actual_usd))",
        "sum(abs(coalesce(amount_usd, 0) - actual_usd))",
    ).first()
    assert model_error / baseline_error < 0.6


def test_backtest_extrapolates_trend_without_leaking_current_year(books):
    months = [add_months(date(2024, 1, 1), n) for n in range(30)]
    ledger = [
        {"month_start": month, "amount_usd": 1000 + 10 * n if n < 24 else 5}
        for n, month in enumerate(months)
    ]
    ledger += [
        {"month_start": "2025-12-01", "region_id": "R20", "amount_usd": None},
        {"department_id": "D31"},
    ]
    predictions_df = forecasting.forecast_ledger(books(ledger=ledger), DEFAULT_CLOSE)
    rows = collect_sorted(
        predictions_df, "region_id", "month_start", "run", "actual_usd", "predicted_usd"
    )
    assert [row[2:] for row in rows[:6]] == [
        ("backtest", 5, 1240 + 10 * n) for n in range(6)
    ]
    assert [row[2:] for row in rows[12:]] == [("backtest", 0, 0)] * 6 + [
        ("forecast", None, 0)
    ] * 6


@pytest.mark.parametrize(
    ("raised_months", "expected"),
    [(range(33, 42), 10_000), ([30], 1000), ([40], 1000), ([41], 1000)],
    ids=["lasting step", "earlier spike", "recent spike", "spike in the last month"],
)
def test_forecast_follows_level_shift_but_ignores_single_outlier(
    books, raised_months, expected
):
    amounts = {
        add_months(date(2023, 1, 1), n): 10_000 if n in raised_months else 1000
        for n in range(42)
    }
    ledger = [
        {"month_start": month, "amount_usd": amount}
        for month, amount in amounts.items()
    ]
    predictions_df = forecasting.forecast_ledger(
        books(ledger=ledger), DEFAULT_CLOSE
    ).where("run = 'forecast'")
    assert collect_values(predictions_df, "predicted_usd") == pytest.approx(
        [expected] * 6, rel=0.01
    )


def test_margin_regression_matches_numpy_least_squares(spark, source):
    source_dir = source(**generate_edge_case_rows(seed=7))
    observations = connect_duckdb(source_dir).sql(
        """SELECT 1, (contract_type IS NOT DISTINCT FROM 'Fixed Price')::INT,
                  ifnull(sum(billable_hours), 0) / planned_hours - 1,
                  ifnull(sum(subcontractor_cost_usd), 0) / sum(revenue_usd), ln(greatest(sum(revenue_usd), 0.01)),
                  ifnull(sum(gross_profit_usd), 0) / sum(revenue_usd)
           FROM dim_project JOIN fact_project_financials USING (project_id)
           WHERE status = 'Completed' AND planned_hours > 0
           GROUP BY project_id, contract_type, planned_hours HAVING sum(revenue_usd) > 0"""
    )
    values = np.array(observations.fetchall(), dtype=float)
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(values[:, :-1], values[:, -1])
    fitted = margin_regression.fit_margin_regression(
        Books.open(spark, source_dir)
    ).collect()
    assert [row.coefficient for row in fitted] == pytest.approx(coefficients, rel=1e-6)
    assert fitted[0].projects == len(values)
    assert fitted[0].r_squared == pytest.approx(
        1 - residual_ss / values[:, -1].var() / len(values)
    )


@pytest.mark.parametrize(
    "case",
    [
        "equal margins",
        "one contract type",
        "subcontracting follows contract",
        "too few",
    ],
)
def test_margin_regression_handles_degenerate_inputs(books, case):
    project_ids = range(1, 4 if case == "too few" else 13)
    is_fixed_price = {n: case != "one contract type" and n % 2 for n in project_ids}
    subcontractor_shares = (
        is_fixed_price
        if case == "subcontracting follows contract"
        else {n: n % 5 for n in project_ids}
    )
    contract = {"status": "Completed", "planned_hours": 10}
    fitted_df = margin_regression.fit_margin_regression(
        books(
            projects=[
                {
                    **contract,
                    "project_id": n,
                    "contract_type": "Fixed Price" * is_fixed_price[n],
                }
                for n in project_ids
            ],
            project_financials=[
                {
                    "project_id": n,
                    "revenue_usd": 10 * n,
                    "gross_profit_usd": 3 * n,
                    "billable_hours": n % 3,
                    "subcontractor_cost_usd": n * subcontractor_shares[n],
                }
                for n in project_ids
            ],
        )
    )
    assert collect_values(fitted_df, "coefficient") == (
        pytest.approx([0.3, 0, 0, 0, 0]) if case == "equal margins" else [None] * 5
    )
    assert collect_values(fitted_df, "r_squared") == [None] * 5


def test_cash_backtest_approximates_actual_collections(real):
    close = Close(date(2025, 12, 31))
    weekly_forecast = cash.forecast_collections(real, close).collect()
    invoices_df = receivables.current_invoices(
        real.invoices, "issue_date", "paid_date", "invoice_amount_usd"
    )
    for horizon_weeks in (4, 13):
        paid_in_horizon = f"paid_date > '{close.day}' AND paid_date <= '{close.day + timedelta(weeks=horizon_weeks)}'"
        collections_df = invoices_df.where(
            f"issue_date <= '{close.day}' AND {paid_in_horizon}"
        ).agg(F.sum("invoice_amount_usd"))
        forecast_receipts = sum(
            row.expected_receipts_usd
            for row in weekly_forecast
            if row.week_no <= horizon_weeks
        )
        assert float(forecast_receipts) == pytest.approx(
            collect_values(collections_df)[0], rel=0.1
        )


def test_cash_forecast_follows_payment_history_and_writes_off_stale_invoices(books):
    paid_invoices = [
        {"due_date": "2026-01-01", "paid_date": "2026-01-11", "invoice_amount_usd": 1}
    ] * 500
    open_invoices = [
        {"due_date": "2026-06-30", "outstanding_usd": 100},
        {"due_date": "2024-01-01", "outstanding_usd": 7},
    ]
    first_week, second_week, *_ = cash.forecast_collections(
        books(invoices=paid_invoices + open_invoices), DEFAULT_CLOSE
    ).collect()
    assert (
        first_week.week_start,
        first_week.expected_receipts_usd,
        first_week.expected_write_offs_usd,
    ) == (date(2026, 7, 1), 0, 7)
    assert second_week.expected_receipts_usd > 99


def test_invoice_due_in_far_future_is_collected_near_due_date(books):
    paid_invoices = [
        {"due_date": "2026-01-01", "paid_date": "2026-01-11", "invoice_amount_usd": 1}
    ] * 500
    long_dated_invoice = {"due_date": "2027-03-31", "outstanding_usd": 100}
    weeks = cash.forecast_collections(
        books(invoices=[*paid_invoices, long_dated_invoice]), DEFAULT_CLOSE
    ).collect()
    (receipt_week,) = [week for week in weeks if week.expected_receipts_usd]
    assert (
        receipt_week.week_start <= date(2027, 4, 10) <= receipt_week.week_end
        and receipt_week.expected_receipts_usd > 99
    )
    assert [week.week_no for week in weeks] == list(range(1, len(weeks) + 1)) and weeks[
        -1
    ].closing_ar_usd == 0


def test_receipts_and_write_offs_sum_to_open_balance(hostile):
    latest_invoices = {
        row.invoice_id: row
        for row in sorted(hostile.invoices.collect(), key=lambda row: row.as_of_date)
    }
    open_balance = sum(
        max((row.invoice_amount_usd if row.paid_date else row.outstanding_usd) or 0, 0)
        for row in latest_invoices.values()
        if (row.issue_date or date.min)
        <= DEFAULT_CLOSE.day
        < (row.paid_date or date.max)
    )
    weeks = cash.forecast_collections(hostile, DEFAULT_CLOSE).collect()
    assert (
        sum(row.expected_receipts_usd + row.expected_write_offs_usd for row in weeks)
        == open_balance
    )
    for row in weeks:
        assert (
            row.opening_ar_usd - row.expected_receipts_usd - row.expected_write_offs_usd
            == row.closing_ar_usd
        )
        assert min(row[4:]) >= 0
