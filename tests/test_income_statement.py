from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closeline import Books, Chart, Close, chart
from closeline.operators import controls, kpi, planning, pnl, revenue_gap, variance
from closeline.periods import DEFAULT_CLOSE
from closeline.plans.publishing import build_reporting_views
from closeline.sources import schema
from closeline.sources.books import union_budget_and_forecast
from tests.comparing import collect_values, collect_sorted

YEAR_TO_DATE = DEFAULT_CLOSE.year_to_date


def make_account_rows(month: str = "2026-06-01", **amounts) -> list[dict]:
    return [
        {"month_start": month, "account_id": account, "amount_usd": amount}
        for account, amount in amounts.items()
    ]


def test_monthly_statement_matches_hand_calculated_values(books):
    ledger = make_account_rows(
        A4000=800,
        A4010=150,
        A4020=50,
        A5110=200,
        A5020=100,
        A7010=90,
        A7210=80,
        A7410=70,
        A8010=60,
        A0=999,
    )
    assert collect_values(pnl.build_monthly_statement(books(ledger=ledger))) == [
        (
            "2026-06-01",
            "Actual",
            800,
            200,
            1000,
            200,
            100,
            700,
            0.7,
            90,
            80,
            70,
            460,
            0.46,
            60,
            400,
        )
    ]


def test_plan_versions_are_summed_unless_filtered(books):
    dataset = books(
        plan=[{"plan_version": version, "amount_usd": 100} for version in ("V1", "V2")]
    )
    assert collect_values(
        pnl.build_monthly_statement(dataset), "total_revenue_usd"
    ) == [200]
    assert collect_values(
        pnl.build_monthly_statement(dataset.with_plan_versions("V2")),
        "total_revenue_usd",
    ) == [100]


def test_customer_id_is_empty_string_for_plans_and_nullable_for_actuals(books):
    detail_df = pnl.build_scenario_detail(
        books(ledger=[{"customer_id": None, "business_line": "Services"}], plan=[{}])
    )
    assert collect_sorted(detail_df, "scenario", "customer_id", "business_line") == [
        ("Actual", None, "Services"),
        ("Budget", "", "Corporate"),
    ]


def test_comparison_is_ordered_by_month_then_scenario(books):
    plan = [
        {"scenario": "Q2 Forecast"},
        {"scenario": "Budget"},
        {"month_start": "2026-01-01"},
    ]
    monthly_df = pnl.build_monthly_statement(
        books(plan=plan, ledger=[{}, {"month_start": "2025-12-01"}])
    )
    assert collect_values(
        pnl.compare_scenarios(monthly_df, date(2026, 1, 1)), "month_start", "scenario"
    ) == [
        ("2026-01-01", "Budget"),
        ("2026-06-01", "Actual"),
        ("2026-06-01", "Budget"),
        ("2026-06-01", "Q2 Forecast"),
    ]


def test_variance_is_signed_by_section_and_keeps_lines_without_activity(books):
    dataset = books(
        ledger=make_account_rows(A4000=90, A7010=80, A8010=5),
        plan=make_account_rows(A4000=100, A7010=100),
    )
    ranked_df = variance.rank_variances(variance.by_line(dataset, YEAR_TO_DATE))
    rows = collect_values(
        ranked_df,
        "pnl_line",
        "favorable_variance_usd",
        "favorable_variance_pct",
        "variance_status",
    )
    assert rows[:3] == [
        (chart.SALES_MARKETING, 20, 0.2, "Favorable"),
        (chart.SUBSCRIPTION_REVENUE, -10, -0.1, "Unfavorable"),
        (chart.COST_OF_SERVICES, 0, None, "Favorable"),
    ]
    assert len(rows) == 7


def test_spending_variance_is_unfavorable_when_cost_falls_less_than_revenue(books):
    dataset = books(
        ledger=make_account_rows(A4000=80, A5110=18),
        plan=make_account_rows(A4000=100, A5110=20),
    )
    hosting_df = variance.compute_flexed_cost_variance(
        variance.by_line(dataset, YEAR_TO_DATE)
    ).filter("budget_ytd_usd > 0")
    assert collect_values(
        hosting_df,
        "favorable_variance_usd",
        "volume_variance_usd",
        "spending_variance_usd",
    ) == [(2, 4, -2)]


def test_each_drilldown_level_sums_to_total_variance(spark, data_dir):
    dataset = Books.open(spark, f"{data_dir}/sf0.001")
    total_variance = (
        variance.by_line(dataset, YEAR_TO_DATE)
        .agg(F.sum("favorable_variance_usd"))
        .first()[0]
    )
    levels = variance.build_variance_drilldown(dataset, YEAR_TO_DATE).groupBy(
        *[F.col(column) == "ALL" for column in variance.DRILL_COLUMNS]
    )
    assert [
        row[-1] for row in levels.agg(F.sum("favorable_variance_usd")).collect()
    ] == [total_variance] * 16


def test_period_margins_use_totals_not_monthly_averages(books):
    ledger = make_account_rows("2026-01-01", A4000=100, A5110=100) + make_account_rows(
        "2026-03-01", A4000=900
    )
    quarter_df = pnl.build_period_statement(books(ledger=ledger)).filter(
        "period_type = 'Quarter'"
    )
    assert collect_values(quarter_df, "months_present", "gross_margin_pct") == [
        (2, 0.9)
    ]


def test_kpis_require_subscriptions_but_not_headcount(books):
    ledger = make_account_rows("2026-05-01", A4000=1) + make_account_rows(
        "2026-06-01", A4000=2
    )
    monthly_df = kpi.compute_monthly_kpis(
        books(ledger=ledger, subscriptions=[{"ending_mrr_usd": 10}])
    )
    assert collect_values(monthly_df, "month_start", "ending_arr_usd", "total_fte") == [
        ("2026-06-01", 120, None)
    ]


def test_margin_bridge_attributes_revenue_stream_shift_to_mix_not_rate(books):
    ledger = make_account_rows("2026-05-01", A4000=500, A5110=100, A4010=500, A5020=400)
    ledger += make_account_rows(
        "2026-06-01", A4000=750, A5110=150, A4010=250, A5020=200
    )
    june_df = kpi.build_margin_bridge(books(ledger=ledger)).filter(
        "month_start = '2026-06-01'"
    )
    assert collect_values(june_df, "margin_change", "mix_effect", "rate_effect") == [
        pytest.approx((0.15, 0.15, 0))
    ]


def test_supports_custom_tables_chart_and_close_date(spark, books):
    target_row = {"scenario": "Target", "month_start": "2024-02-01", "amount_usd": 40}
    base_books = books(
        ledger=make_account_rows("2024-02-01", A4000=30), plan=[target_row]
    )
    table_dfs = {table.name: base_books.table(table) for table in schema.TABLES}
    table_dfs["fact_gl_actuals"] = base_books.ledger.withColumn(
        "amount_usd", F.col("amount_usd").cast("double")
    )
    custom_books = Books.of(spark, table_dfs, Chart(budget_scenario="Target"))
    assert -10 in collect_values(
        variance.by_line(custom_books, Close(date(2024, 3, 31)).year_to_date),
        "favorable_variance_usd",
    )


def test_views_and_controls_support_reduced_schema_and_separate_plan_tables(
    spark, books
):
    full_books = books(
        ledger=make_account_rows(A4000=30), plan=make_account_rows(A4000=40)
    )
    optional_columns = (
        "entry_id",
        "entry_type",
        "corrects_entry_id",
        "posted_at",
        "memo",
        "loaded_at",
        "planned_hours",
    )
    table_dfs = {
        table.name: full_books.table(table).drop(
            *optional_columns, "parent_customer_id"
        )
        for table in schema.TABLES
    }
    table_dfs["fact_plan"] = union_budget_and_forecast(
        full_books.plan.drop("scenario").withColumnRenamed(
            "plan_version", "budget_version"
        ),
        full_books.plan.drop("scenario").withColumnRenamed(
            "plan_version", "forecast_version"
        ),
    )
    reduced_books = Books.of(spark, table_dfs)
    views = {
        name: view.build()
        for name, view in build_reporting_views(reduced_books, DEFAULT_CLOSE).items()
    }
    revenue = collect_sorted(views["monthly_pnl"], "scenario", "total_revenue_usd")
    assert revenue == [("Actual", 30), ("Budget", 40), ("Q2 Forecast", 40)]
    assert collect_values(controls.evaluate_controls(reduced_books), "difference")[
        3:5
    ] == [-11, -11]


def test_account_growth_rate_overrides_pnl_line_rate(books):
    growth_rates = planning.Rates(
        {chart.SERVICES_REVENUE: Decimal("0.5")},
        Decimal("-0.1"),
        {"A4020": Decimal("0.005")},
    )
    budget_df = planning.budget(
        books(ledger=make_account_rows("2025-03-01", A4010=1, A4020=1, A7010=1)),
        2026,
        "Draft",
        growth_rates,
    )
    assert collect_sorted(budget_df, "month_start", "account_id", "amount_usd") == [
        ("2026-03-01", "A4010", 1.5),
        ("2026-03-01", "A4020", 1.01),
        ("2026-03-01", "A7010", 0.9),
    ]


def make_monthly_rows(**amounts_from_january) -> list[dict]:
    return [
        {
            "month_start": date(2026, month, 1),
            "account_id": account,
            "amount_usd": amount,
        }
        for account, amounts in amounts_from_january.items()
        for month, amount in enumerate(amounts, start=1)
    ]


@pytest.mark.parametrize(
    "growth", [[100] * 6, [0, 100, 0, 40, 0, 300]], ids=["steady", "uneven"]
)
def test_gap_is_fully_attributed_to_opening_run_rate_when_growth_matches_plan(
    books, growth
):
    opening_mrrs = [900 + sum(growth[:month]) for month in range(6)]
    revenue = [
        opening_mrr + expansion_mrr // 2
        for opening_mrr, expansion_mrr in zip(opening_mrrs, growth)
    ]
    dataset = books(
        plan=make_monthly_rows(A4000=[amount + 50 for amount in revenue]),
        ledger=make_monthly_rows(A4000=revenue),
        subscriptions=[
            {
                "month_start": date(2026, month, 1),
                "opening_mrr_usd": opening_mrr,
                "expansion_mrr_usd": expansion_mrr,
            }
            for month, (opening_mrr, expansion_mrr) in enumerate(
                zip(opening_mrrs, growth), start=1
            )
        ],
    )
    causes_df = revenue_gap.attribute_revenue_gap(dataset, DEFAULT_CLOSE).filter(
        "amount_usd <> 0"
    )
    assert collect_values(causes_df, "cause", "amount_usd", "share_of_gap") == [
        ("Opening run rate against budget", -300, 1)
    ]


def test_classifies_churn_as_recurring_and_late_starts_as_timing(books):
    project = {
        "start_month": "2026-03-01",
        "planned_end_month": "2026-06-01",
        "contract_value_usd": 400,
    }
    dataset = books(
        plan=[*make_monthly_rows(A4000=[100] * 6), *make_account_rows(A4010=800)],
        ledger=make_account_rows(A4000=350, A4010=200),
        subscriptions=[
            {
                "month_start": "2026-01-01",
                "opening_mrr_usd": 100,
                "ending_mrr_usd": 100,
            },
            {"month_start": "2026-04-01", "opening_mrr_usd": 100, "churn_mrr_usd": 100},
        ],
        projects=[{**project, "project_id": "P1"}, {**project, "project_id": "P2"}],
        project_financials=[
            {"month_start": month, "revenue_usd": 100}
            for month in ("2026-05-01", "2026-06-01")
        ],
    )
    causes_df = revenue_gap.attribute_revenue_gap(dataset, DEFAULT_CLOSE).filter(
        "amount_usd <> 0"
    )
    assert collect_values(causes_df, "cause", "nature", "amount_usd") == [
        ("Gross customer churn", "recurring", -250),
        ("Projects that started late", "timing", -200),
        ("Projects that have yet to start", "timing", -400),
    ]


def test_gap_causes_sum_to_variance_per_revenue_stream(spark, data_dir):
    dataset = Books.open(spark, f"{data_dir}/sf0.01")
    attributed_df = (
        revenue_gap.attribute_revenue_gap(dataset, DEFAULT_CLOSE)
        .groupBy("stream")
        .agg(F.sum("amount_usd").alias("amount"))
    )
    variances_df = variance.by_line(dataset, YEAR_TO_DATE).filter(
        "pnl_line LIKE '%Revenue'"
    )
    assert collect_sorted(attributed_df, "amount") == collect_sorted(
        variances_df, "favorable_variance_usd"
    )
