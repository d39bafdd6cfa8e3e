"""Report tests with hand-calculated results, using small datasets with a row on each side of every boundary."""

from closeline import reports
from tests.comparing import collect_values, collect_sorted

SUBSCRIPTION = "Subscription Revenue"
SERVICES = "Professional Services Revenue"


def make_monthly_rows(
    month: str = "2026-06-01", overrides: dict | None = None, **amounts
) -> list[dict]:
    return [
        {
            "month_start": month,
            "account_id": account_id,
            "amount_usd": amount,
            **(overrides or {}),
        }
        for account_id, amount in amounts.items()
    ]


def make_forecast_rows(month: str, **amounts) -> list[dict]:
    return make_monthly_rows(month, {"scenario": "Q2 Forecast"}, **amounts)


def test_renewal_uplift_rounds_half_up_and_is_never_negative(spark, source):
    mrr_rows = [
        ("C1", "100.50", 1, "101.50"),
        ("C2", 100, 9, 109),
        ("C3", 40, 0, 0),
        ("C4", 0, 0, 70),
        ("C5", 10, 0, 10),
    ]
    source_dir = source(
        customers=[
            {"customer_id": f"C{n}", "renewal_month": 6 if n < 5 else 5}
            for n in range(1, 6)
        ],
        subscriptions=[
            {
                "customer_id": customer_id,
                "opening_mrr_usd": opening,
                "expansion_mrr_usd": expansion,
                "ending_mrr_usd": ending,
            }
            for customer_id, opening, expansion, ending in mrr_rows
        ],
    )
    # 3% of 100.50 is 3.015, which rounds to 3.02; 1.00 of that uplift was realized.
    assert collect_values(reports.renewal_outcomes(spark, source_dir)) == [
        ("2026-06-01", "SMB", 3, 1, 2886, 480, 2526, 24.24)
    ]


def test_risk_concentration_flags_margin_below_25_pct_and_invoices_due_before_close(
    spark, source
):
    financials_by_project = {
        "P1": (100000, "24999.99"),
        "P2": (100000, 25000),
        "P3": ("99999.99", 0),
    }
    source_dir = source(
        customers=[{"customer_id": "C1"}, {"customer_id": "C2"}],
        projects=[{"project_id": project_id} for project_id in financials_by_project],
        project_financials=[
            {
                "project_id": project_id,
                "revenue_usd": revenue,
                "gross_profit_usd": profit,
            }
            for project_id, (revenue, profit) in financials_by_project.items()
        ],
        invoices=[
            {"due_date": "2026-06-29", "outstanding_usd": 7},
            {"due_date": "2026-06-30", "outstanding_usd": 9, "customer_id": "C2"},
        ],
    )
    assert collect_values(reports.risk_concentration(spark, source_dir)) == [
        ("R10", "SMB", 2, 1, 7, 1, 100000, 1)
    ]


def test_payroll_cost_change_is_all_volume_effect_without_prior_headcount(
    spark, source
):
    source_dir = source(
        headcount=[
            {
                "month_start": "2025-06-01",
                "fte": "0.6",
                "total_personnel_cost_usd": 100,
            },
            {"month_start": "2025-07-01", "total_personnel_cost_usd": 999},
            {"total_personnel_cost_usd": 200},
            {"region_id": "R20", "total_personnel_cost_usd": 50},
        ]
    )
    drivers_df = reports.payroll_cost_drivers(spark, source_dir)
    effects = collect_sorted(
        drivers_df, "region_id", "volume_effect_usd", "rate_effect_usd"
    )
    assert effects == [("R10", 66.67, 33.33), ("R20", 50, 0)]


def test_ttm_spans_twelve_calendar_months_and_growth_uses_absolute_base(spark, source):
    source_dir = source(
        ledger=[
            *make_monthly_rows("2025-06-01", A4000=-10),
            *make_monthly_rows("2025-07-01", A4000=3),
            *make_monthly_rows(A4000=5),
        ]
    )
    columns = (
        "month_start",
        "amount_usd",
        "ytd_usd",
        "ttm_usd",
        "prior_year_usd",
        "growth_pct",
    )
    trends = collect_sorted(reports.pnl_trailing_trends(spark, source_dir), *columns)
    assert len(trends) == 13
    assert trends[-2:] == [
        ("2026-05-01", 0, 0, -7, None, None),
        ("2026-06-01", 5, 5, 8, -10, 1.5),
    ]


def test_arr_losses_are_net_of_gains_and_use_latest_version(spark, source):
    source_dir = source(
        subscriptions=[
            {
                "customer_id": "C1",
                "month_start": "2026-02-01",
                "contraction_mrr_usd": 5,
            },
            {"customer_id": "C1", "expansion_mrr_usd": 2},
            {"customer_id": "C2", "churn_mrr_usd": 99, "loaded_at": "2026-06-30"},
            {"customer_id": "C2", "churn_mrr_usd": 4},
            {"customer_id": "C3", "churn_mrr_usd": 6, "new_mrr_usd": 6},
            {"customer_id": "C4", "month_start": "2025-12-01", "churn_mrr_usd": 50},
        ]
    )
    losses = collect_values(
        reports.largest_arr_losses(spark, source_dir),
        "customer_id",
        "net_lost_arr_usd",
        "last_loss_month",
    )
    assert losses == [("C2", 48, "2026-06-01"), ("C1", 36, "2026-02-01")]


def test_outlook_uses_forecast_for_closed_months_and_tie_out_flags_stale_values(
    spark, source
):
    source_dir = source(
        ledger=make_monthly_rows(A4000=90),
        plan=[
            *make_forecast_rows("2026-06-01", A4000=100),
            *make_forecast_rows("2026-07-01", A4000=50, A7010=20, A8010=9),
            *make_forecast_rows("2027-01-01", A4000=999),
            *make_monthly_rows("2026-12-01", A4000=200, A5110=40),
        ],
    )
    assert collect_sorted(reports.report_full_year_outlook(spark, source_dir)) == [
        ("adjusted_ebitda", 100, 30, 130, 160, -30),
        ("revenue", 100, 50, 150, 200, -50),
    ]
    assert collect_values(reports.forecast_actuals_tieout(spark, source_dir)) == [
        ("2026-06-01", SUBSCRIPTION, 100, 90, 10)
    ]


def test_date_coverage_counts_gaps_between_first_and_last_month(spark, source):
    source_dir = source(
        invoices=[
            {"issue_date": issue_date}
            for issue_date in ("2025-11-30", "2026-02-01", "2026-02-28", None, None)
        ],
        plan=make_monthly_rows(A4000=1),
    )
    coverage_by_table = {
        row[0]: row[1:]
        for row in collect_values(reports.audit_date_coverage(spark, source_dir))
    }
    assert len(coverage_by_table) == 8
    assert coverage_by_table["fact_invoice"] == ("2025-11-01", "2026-02-01", 2, 2, 2)
    assert coverage_by_table["fact_budget"] == ("2026-06-01", "2026-06-01", 1, 0, 0)
    assert coverage_by_table["fact_forecast"] == (None, None, 0, 0, 0)


def test_null_policy_allows_null_only_when_condition_is_true(spark, source):
    source_dir = source(
        customers=[
            {"customer_id": customer_id} for customer_id in ("gone", "back", "new")
        ],
        subscriptions=[
            {"customer_id": "gone", "churn_mrr_usd": 1},
            {"customer_id": "back", "month_start": "2026-01-01", "churn_mrr_usd": 1},
            {"customer_id": "back"},
        ],
        invoices=[
            {"outstanding_usd": 1, "project_id": None},
            {"project_id": ""},
            {"outstanding_usd": None},
        ],
        ledger=[
            {"entry_type": entry_type, "customer_id": None, "project_id": None}
            for entry_type in ("Payroll", "Usage", "Project", None)
        ],
    )
    assert collect_sorted(reports.audit_null_policy(spark, source_dir)) == [
        ("dim_customer", "churn_month", 2, 1),
        ("fact_gl_actuals", "customer_id", 1, 3),
        ("fact_gl_actuals", "project_id", 2, 2),
        ("fact_invoice", "days_to_pay", 1, 2),
        ("fact_invoice", "paid_date", 1, 2),
        ("fact_invoice", "project_id", 1, 0),
    ]


def test_primary_key_audit_counts_duplicate_keys_once_and_treats_nulls_as_equal(
    spark, source
):
    source_dir = source(
        subscriptions=[
            {"customer_id": customer_id}
            for customer_id in ("C1", "C1", "C1", "c1", None, None)
        ]
    )
    audit_by_table = {
        row[0]: row[1:]
        for row in collect_values(reports.audit_primary_keys(spark, source_dir))
    }
    assert audit_by_table["fact_subscription_mrr"] == ("customer_id, month_start", 2)
    assert audit_by_table["fact_invoice"] == ("invoice_id", 0)


def test_roster_audit_classifies_each_payroll_and_hours_mismatch(spark, source):
    payroll_rows = [("both", "D03"), ("moved", "D03"), ("idle", "D03")]
    payroll_rows += [("moved", "D31"), ("seller", "D31"), ("clerk", "D51")]
    source_dir = source(
        headcount=[
            {"employee_id": employee_id, "department_id": department_id}
            for employee_id, department_id in payroll_rows
        ],
        utilization=[
            {"employee_id": employee_id}
            for employee_id in ("both", "moved", "seller", "ghost")
        ],
    )
    assert collect_sorted(
        reports.audit_roster_mismatches(spark, source_dir), "employee_id", "finding"
    ) == [
        ("ghost", "hours_without_payroll"),
        ("idle", "services_staff_without_hours"),
        ("seller", "hours_outside_services"),
    ]


def test_dso_uses_trailing_three_months_and_rounds_half_up(spark, source):
    invoices = [
        {"outstanding_usd": 50},
        {"outstanding_usd": -9},
        {"outstanding_usd": 9, "customer_id": "unknown"},
    ]
    ledger = [
        *make_monthly_rows("2026-03-01", A4000=999),
        *make_monthly_rows("2026-04-01", A4000=600),
        *make_monthly_rows(A4010=400, A7010=99),
    ]
    assert collect_values(
        reports.report_dso(spark, source(invoices=invoices, ledger=ledger))
    ) == [(50, 1000, 91, 4.6)]
    assert collect_values(reports.report_dso(spark, source(invoices=invoices))) == [
        (50, 0, 91, None)
    ]


def test_executive_snapshot_sums_flows_and_uses_closing_month_balances(spark, source):
    source_dir = source(
        ledger=[
            *make_monthly_rows("2025-12-01", A4000=2, A4010=1),
            *make_monthly_rows(A4000=80, A5110=20, A7010=50, A8010=5),
        ],
        plan=[
            *make_monthly_rows(A4000=100),
            *make_monthly_rows("2026-07-01", A4000=110),
            *make_forecast_rows("2026-12-01", A4010=170),
        ],
        subscriptions=[
            {"ending_mrr_usd": 10},
            {"month_start": "2026-05-01", "ending_mrr_usd": 99},
        ],
        headcount=[{"fte": "0.25"}, {"fte": 1}],
    )
    assert dict(
        collect_values(reports.report_executive_snapshot(spark, source_dir))
    ) == {
        "prior_year_revenue": 3,
        "prior_year_subscription_share": 0.6667,
        "prior_year_services_share": 0.3333,
        "ytd_revenue": 80,
        "ytd_revenue_vs_budget": -20,
        "ytd_adjusted_ebitda": 10,
        "ytd_adjusted_ebitda_margin": 0.125,
        "full_year_forecast_revenue": 170,
        "full_year_budget_revenue": 210,
        "ending_arr": 120,
        "total_fte": 1.3,
        "services_utilization": None,
    }


def test_revenue_shares_are_relative_to_each_period_total(spark, source):
    ledger = [
        *make_monthly_rows("2026-05-01", A4000=5, A4010=-5),
        *make_monthly_rows(A4000=15),
        *make_monthly_rows("2026-04-01", A7010=9),
    ]
    mix_df = reports.report_revenue_mix(spark, source(ledger=ledger))
    assert collect_sorted(
        mix_df, "period_type", "period_start", "subscription_share", "services_share"
    ) == [
        ("Month", "2026-05-01", None, None),
        ("Month", "2026-06-01", 1, 0),
        ("Year", "2026-01-01", 1.3333, -0.3333),
    ]


def test_segment_mix_uses_ttm_revenue_and_closing_arr(spark, source):
    source_dir = source(
        subscriptions=[
            {"month_start": "2025-06-01", "recognized_revenue_usd": 999},
            {
                "month_start": "2025-07-01",
                "recognized_revenue_usd": 10,
                "ending_mrr_usd": 99,
            },
            {"recognized_revenue_usd": 20, "ending_mrr_usd": 5},
        ],
        project_financials=[
            {"customer_id": "missing", "revenue_usd": 4},
            {"customer_id": None, "revenue_usd": 6},
        ],
    )
    assert collect_sorted(reports.report_segment_mix(spark, source_dir)) == [
        ("SMB", 1, 30, 0.75, 60, 1),
        ("Unknown", 1, 10, 0.25, 0, 0),
    ]


def test_unmatched_customer_keeps_id_and_gets_unknown_segment(spark, source):
    unmatched_rows = make_monthly_rows(
        "2026-01-01", {"customer_id": "C9", "project_id": None}, A4010=7
    )
    source_dir = source(
        ledger=[
            *make_monthly_rows("2025-06-01", A4000=10),
            *make_monthly_rows("2025-07-01", A4000=999),
            *unmatched_rows,
        ]
    )
    assert collect_sorted(reports.report_revenue_gap_drivers(spark, source_dir)) == [
        ("customer", "C1", "recurring", 0, 10, -10),
        ("customer", "C9", "services", 7, 0, 7),
        ("project", "P1", "recurring", 0, 10, -10),
        ("project", "Unknown", "services", 7, 0, 7),
        ("segment", "SMB", "recurring", 0, 10, -10),
        ("segment", "Unknown", "services", 7, 0, 7),
    ]


def test_invoice_is_past_due_when_due_date_has_passed_or_is_null(spark, source):
    open_invoices = [
        ("C1", "2026-06-30", 20),
        ("C1", "2026-06-29", 10),
        ("C2", None, 10),
        ("C3", "2026-01-01", 99),
    ]
    source_dir = source(
        customers=[{"customer_id": f"C{n}", "region_id": f"R{n}0"} for n in (1, 2, 3)],
        invoices=[
            {
                "customer_id": customer_id,
                "due_date": due_date,
                "outstanding_usd": amount,
            }
            for customer_id, due_date, amount in open_invoices
        ],
    )
    assert collect_sorted(reports.report_ar_by_region(spark, source_dir)) == [
        ("R10", "North", 2, 30, 10, 0.3333, 0.75),
        ("R20", "South", 1, 10, 10, 1, 0.25),
    ]
    past_due_df = reports.report_past_due_customers(spark, source_dir)
    assert collect_sorted(
        past_due_df,
        "past_due_rank",
        "customer_id",
        "past_due_usd",
        "oldest_days_past_due",
    ) == [
        (1, "C1", 10, 1),
        (2, "C2", 10, None),
    ]


def test_region_budget_is_allocated_by_prior_year_revenue(spark, source):
    enterprise_customer = {"customer_id": "C2"}
    source_dir = source(
        customers=[
            {"customer_id": "C1"},
            {**enterprise_customer, "segment": "Enterprise"},
        ],
        ledger=[
            *make_monthly_rows("2025-01-01", A4000=10),
            *make_monthly_rows("2025-01-01", enterprise_customer, A4000=20),
            *make_monthly_rows(A4000=40, A4010=5),
        ],
        plan=[
            *make_monthly_rows(A4000=100, A4010=8),
            *make_monthly_rows("2026-07-01", A4000=999),
        ],
    )
    gaps_df = reports.revenue_gap_by_region_segment(spark, source_dir)
    assert collect_sorted(gaps_df) == [
        ("R10", "Enterprise", "recurring", 0, 20, -20, 66.67, -66.67),
        ("R10", "SMB", "recurring", 40, 10, 30, 33.33, 6.67),
        ("R10", "SMB", "services", 5, 0, 5, None, None),
    ]
    segment_drivers_df = reports.report_revenue_gap_drivers(spark, source_dir).filter(
        "dimension = 'segment'"
    )
    assert collect_sorted(gaps_df, "segment", "stream", "change_usd") == collect_sorted(
        segment_drivers_df, "member", "stream", "change_usd"
    )


def test_margin_rate_effect_breaks_out_hosting_and_utilization(spark, source):
    source_dir = source(
        ledger=[
            *make_monthly_rows("2026-04-01", A4000=100, A5110=25, A4010=100, A5020=50),
            *make_monthly_rows("2026-05-01", A4000=100, A5110=25, A4010=100, A5020=25),
            *make_monthly_rows("2026-06-01", A4000=150, A5110=75, A4010=50, A5020=50),
        ],
        utilization=[
            {"month_start": "2026-05-01", "available_hours": 10, "billable_hours": 8},
            {"month_start": "2026-06-01", "available_hours": 10, "billable_hours": 4},
        ],
    )
    assert collect_sorted(reports.margin_rate_effects(spark, source_dir)) == [
        ("2026-04-01", None, None, None, None, None),
        ("2026-05-01", 0.125, 0, None, 0, 0.125),
        ("2026-06-01", -0.375, -0.1875, -0.0625, 0, -0.125),
    ]
    assert collect_sorted(
        reports.report_margin_drivers(spark, source_dir), "rate_effect"
    ) == [None, -0.375, 0.125]


def test_mrr_is_committed_until_renewal_and_backlog_until_exhausted(spark, source):
    project = {
        "status": "In Progress",
        "start_month": "2026-08-01",
        "planned_end_month": "2026-10-01",
    }
    source_dir = source(
        customers=[
            {"customer_id": "C1", "segment": "Enterprise", "renewal_month": 9},
            {"customer_id": "C2", "renewal_month": 6},
        ],
        subscriptions=[
            {"customer_id": customer_id, "ending_mrr_usd": mrr}
            for customer_id, mrr in (("C1", 250), ("C2", 10), ("C9", 99))
        ],
        projects=[{**project, "contract_value_usd": 100}],
        project_financials=[{"revenue_usd": 20}],
        plan=make_forecast_rows("2026-09-01", A4000=300),
    )
    coverage_df = reports.forecast_revenue_coverage(spark, source_dir)
    rows = collect_sorted(
        coverage_df,
        "region_id",
        "pnl_line",
        "month_start",
        "committed_usd",
        "renewal_usd",
        "uncovered_usd",
    )
    assert len(rows) == 24
    assert [row[3] for row in rows if row[:2] == ("R10", SERVICES)] == [
        0,
        33.33,
        33.33,
        13.34,
        0,
        0,
    ]
    # MRR of 250 renews at 250 * 1.03 * 0.982 = 252.865.
    assert [row[3:] for row in rows if row[:2] == ("R10", SUBSCRIPTION)][1:3] == [
        (260, 0, -260),
        (10, 252.87, 37.13),
    ]


def test_churn_above_budget_reduces_revenue_from_mid_month(spark, source):
    budget_driver = {
        "driver_id": 1,
        "month_start": "2026-01-01",
        "opening_mrr_usd": 110,
        "churn_mrr_usd": 2,
    }
    source_dir = source(
        budget_drivers=[
            budget_driver,
            budget_driver,
            {"driver_id": 2, "region_id": "R99", "new_mrr_usd": 4},
        ],
        subscriptions=[
            {"month_start": "2026-01-01", "opening_mrr_usd": 100, "churn_mrr_usd": 6},
            {"opening_mrr_usd": 94},
        ],
    )
    assert collect_sorted(
        reports.mrr_driver_variance(spark, source_dir).filter("favorable_mrr_usd <> 0")
    ) == [
        ("R10", "churn", 6, 2, -4, -22),
        ("R10", "opening", 100, 110, -10, -60),
        ("Unknown", "new", 0, 4, -4, -2),
    ]
