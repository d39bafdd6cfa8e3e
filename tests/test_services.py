from datetime import date

from closeline import Close
from closeline.operators import kpi, projects, workforce
from closeline.periods import DEFAULT_CLOSE
from tests.comparing import collect_values, collect_sorted


def build_staffing_trend(dataset):
    return workforce.compute_staffing_trend(
        workforce.summarize_staffing(dataset), dataset.chart, date(2026, 1, 1)
    )


def test_kpi_utilization_is_weighted_but_trend_uses_regional_max(books):
    dataset = books(
        ledger=[{}],
        subscriptions=[{}],
        headcount=[{"region_id": "R10"}, {"region_id": "R20"}],
        utilization=[
            {"region_id": "R10", "billable_hours": 90, "available_hours": 100},
            {"region_id": "R20", "billable_hours": 150, "available_hours": 300},
        ],
    )
    assert collect_values(
        kpi.compute_monthly_kpis(dataset), "services_utilization_pct"
    ) == [0.6]
    assert collect_values(
        build_staffing_trend(dataset), "services_utilization_pct"
    ) == [0.9]


def test_trend_sums_fte_after_rounding_and_kpis_sum_before_rounding(books):
    quarter_fte_rows = [
        {"department_id": key, "fte": "0.25"} for key in ("D03", "D31", "D51")
    ]
    dataset = books(ledger=[{}], subscriptions=[{}], headcount=quarter_fte_rows)
    assert collect_values(
        build_staffing_trend(dataset), "total_fte", "services_fte"
    ) == [(0.9, 0.3)]
    assert collect_values(kpi.compute_monthly_kpis(dataset), "total_fte") == [0.8]


def test_transfer_is_not_counted_as_leaver_or_joiner(books):
    assignments = [
        ("E1", "05", "D03"),
        ("E1", "06", "D31"),
        ("E1", "06", "D51"),
        ("E2", "05", "D03"),
        ("E3", "06", "D99"),
    ]
    rows = [
        {
            "employee_id": employee,
            "month_start": f"2026-{month}-01",
            "department_id": department,
        }
        for employee, month, department in assignments
    ]
    assert collect_sorted(
        workforce.build_headcount_rollforward(
            books(headcount=rows), DEFAULT_CLOSE.trailing(1)
        )
    ) == [
        ("2026-06-01", "D03", 2, 0, 0, 1, 1, 0),
        ("2026-06-01", "D31", 0, 0, 1, 0, 0, 1),
        ("2026-06-01", "Unknown", 0, 1, 0, 0, 0, 1),
    ]


def test_salary_increase_applies_in_january(books):
    compensation = {"monthly_base_salary_usd": 1000, "bonus_accrual_usd": None}
    dataset = books(headcount=[{"month_start": "2025-11-01", **compensation}])
    projection_df = workforce.project_personnel_cost(dataset, Close(date(2025, 11, 30)))
    costs = collect_sorted(projection_df, "month_start", "total_personnel_cost_usd")
    assert costs[:2] == [("2025-12-01", 1226.5), ("2026-01-01", 1269.43)]
    assert len(costs) == 13


def test_fixed_price_revenue_sums_to_contract_value_and_is_capped(books):
    contract = {
        "contract_type": "Fixed Price",
        "contract_value_usd": 100,
        "planned_hours": 3,
    }
    financials = [
        {"month_start": f"2026-0{month}-01", "billable_hours": 1}
        for month in (1, 2, 3, 4)
    ]
    revenue_df = projects.derive_revenue(
        books(projects=[contract], project_financials=financials)
    ).orderBy("month_start")
    assert collect_values(revenue_df, "earned_revenue_usd") == [33.33, 33.34, 33.33, 0]


def test_margin_exceptions_sort_nulls_first_and_exclude_small_projects(books):
    financials = {
        "P1": (100_000, 5),
        "P2": (100_000, None),
        "P3": ("99999.99", -9000),
        "P4": (200_000, -9000),
    }
    dataset = books(
        projects=[{"project_id": key} for key in [*financials, "P5"]],
        project_financials=[
            {"project_id": key, "revenue_usd": revenue, "gross_profit_usd": profit}
            for key, (revenue, profit) in financials.items()
        ],
    )
    assert collect_values(
        projects.find_margin_exceptions(projects.compute_margins(dataset)), "project_id"
    ) == ["P2", "P4", "P1"]
