"""Staffing, personnel cost and utilization. Source rows are not deduplicated unless noted otherwise."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.chart import UNKNOWN, Chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import (
    safe_divide,
    ratio,
    round_to_cents,
    total,
    total_or_null,
)
from closeline.periods import Close, Period, add_months
from closeline.sources.books import Books

STAFFING_SCHEMA = """month_start date, department_name string, function_group string, region_name string, fte decimal(18,1),
    personnel_cost_usd decimal(18,2), services_utilization_pct decimal(18,4)"""

STAFFING_TREND_SCHEMA = """month_start date, total_fte decimal(18,1), services_fte decimal(18,1),
    services_personnel_cost_usd decimal(18,2), services_utilization_pct decimal(18,4)"""

COST_BRIDGE_SCHEMA = """department_id string, region_id string, prior_fte_months decimal(18,2),
    current_fte_months decimal(18,2), prior_cost_usd decimal(18,2), current_cost_usd decimal(18,2),
    volume_effect_usd decimal(18,2), rate_effect_usd decimal(18,2)"""

PROJECTED_COST_SCHEMA = """employee_id string, month_start date, department_id string, region_id string,
    monthly_base_salary_usd decimal(18,2), bonus_accrual_usd decimal(18,2), benefits_usd decimal(18,2),
    payroll_taxes_usd decimal(18,2), total_personnel_cost_usd decimal(18,2)"""


@dataclass(frozen=True)
class PayPolicy:
    """The merit increase applied at the start of each fiscal year and the employer burden rates on base salary."""

    merit_increase: Decimal = Decimal("0.035")
    benefits: Decimal = Decimal("0.15")
    payroll_taxes: Decimal = Decimal("0.0765")


DEFAULT_PAY_POLICY = PayPolicy()


def sum_reported_fte() -> Column:
    """Sum full-time equivalents (FTE), rounded to the reporting precision of one decimal place."""
    return F.round(total_or_null("fte"), 1)


def utilization() -> Column:
    """Aggregate hours-weighted utilization: total billable hours divided by total available hours."""
    return ratio("sum(billable_hours)", "sum(available_hours)")


def summarize_staffing(books: Books) -> DataFrame:
    """Aggregate FTE and personnel cost per month, department and region, with utilization on services rows."""
    staffing = books.headcount.groupBy("month_start", "department_id", "region_id").agg(
        sum_reported_fte().alias("fte"),
        total_or_null("total_personnel_cost_usd").alias("personnel_cost_usd"),
    )
    services_utilization = (
        books.utilization.groupBy("month_start", "region_id")
        .agg(utilization().alias("services_utilization_pct"))
        .withColumn("department_id", F.lit(books.chart.services_department))
    )
    enriched = staffing.join(books.departments, "department_id").join(
        books.regions, "region_id"
    )
    return conform_to_schema(
        enriched.join(
            services_utilization, ["month_start", "department_id", "region_id"], "left"
        ),
        STAFFING_SCHEMA,
    )


def compute_staffing_trend(staffing: DataFrame, chart: Chart, since: date) -> DataFrame:
    """Aggregate the `summarize_staffing` output by month, summing its already rounded FTE values.

    Utilization is the maximum across regions, not the company-wide rate used in the monthly KPIs.
    """
    in_services = in_list("department_name", chart.services_department_name)
    monthly_totals = (
        staffing.filter(f"month_start >= {literal(since)}")
        .groupBy("month_start")
        .agg(
            total_or_null("fte").alias("total_fte"),
            total("fte", in_services).alias("services_fte"),
            total("personnel_cost_usd", in_services).alias(
                "services_personnel_cost_usd"
            ),
            F.max("services_utilization_pct").alias("services_utilization_pct"),
        )
    )
    return conform_to_schema(monthly_totals, STAFFING_TREND_SCHEMA).orderBy(
        "month_start"
    )


def build_headcount_rollforward(books: Books, period: Period) -> DataFrame:
    """Build the monthly headcount roll-forward per department: opening, joiners, transfers, leavers and closing.

    Employees are deduplicated to one row per month and assigned to their lowest known department ID.
    """
    known_departments = books.departments.selectExpr(
        "department_id", "department_id AS known_id"
    )
    employee_months = (
        books.headcount.filter(
            Period(add_months(period.first, -1), period.last).covers()
        )
        .join(known_departments, "department_id", "left")
        .groupBy("employee_id", "month_start")
        .agg(F.expr(f"coalesce(min(known_id), {literal(UNKNOWN)}) AS department_id"))
    )
    employee_window = Window.partitionBy("employee_id").orderBy("month_start")
    lag_lead_columns = {
        "was_here": F.lag("month_start")
        .over(employee_window)
        .eqNullSafe(F.add_months("month_start", -1)),
        "stays": F.lead("month_start")
        .over(employee_window)
        .eqNullSafe(F.add_months("month_start", 1)),
        "came_from": F.lag("department_id").over(employee_window),
        "goes_to": F.lead("department_id").over(employee_window),
    }
    movements = (
        employee_months.withColumns(lag_lead_columns)
        .groupBy("month_start", "department_id")
        .agg(
            F.expr("count(*) AS heads"),
            F.expr("count_if(NOT was_here) AS joined"),
            F.expr("count_if(was_here AND came_from <> department_id) AS moved_in"),
            F.expr("count_if(stays AND goes_to <> department_id) AS moving_out"),
            F.expr("count_if(NOT stays) AS leaving"),
        )
    )
    # Closing headcount is the next month's opening headcount. Leavers and transfers out are reported in that next month.
    return (
        movements.selectExpr("*", "explode(array(0, 1)) AS later")
        .groupBy(
            F.expr("add_months(month_start, later) AS month_start"), "department_id"
        )
        .agg(
            F.expr("sum(IF(later = 1, heads, 0)) AS opening_heads"),
            F.expr("sum(IF(later = 0, joined, 0)) AS joiners"),
            F.expr("sum(IF(later = 0, moved_in, 0)) AS transfers_in"),
            F.expr("sum(IF(later = 1, moving_out, 0)) AS transfers_out"),
            F.expr("sum(IF(later = 1, leaving, 0)) AS leavers"),
            F.expr("sum(IF(later = 0, heads, 0)) AS closing_heads"),
        )
        .filter(period.covers())
    )


def find_roster_mismatches(books: Books) -> DataFrame:
    """Find employee months where payroll and time tracking disagree on who works in services.

    Each mismatch distorts the cost per available hour. There is no employee master table to validate
    against, so the two feeds are reconciled with each other.
    """
    in_services = in_list("department_id", books.chart.services_department)
    payroll = books.headcount.selectExpr("*", "true AS on_payroll")
    combined_feeds = union_by_name(
        [payroll, books.utilization.selectExpr("*", "false AS on_payroll")]
    )
    finding_expr = f"""CASE
        WHEN NOT bool_or(on_payroll) THEN 'hours_without_payroll'
        WHEN NOT bool_and(on_payroll) AND count_if({in_services}) = 0 THEN 'hours_outside_services'
        WHEN bool_and(on_payroll) AND count_if({in_services}) > 0 THEN 'services_staff_without_hours' END"""
    return (
        combined_feeds.groupBy("employee_id", "month_start")
        .agg(
            F.expr(f"{finding_expr} AS finding"),
            total("available_hours").alias("available_hours"),
            total("total_personnel_cost_usd", in_services).alias("services_cost_usd"),
        )
        .filter("finding IS NOT NULL")
    )


def build_cost_bridge(books: Books, period: Period) -> DataFrame:
    """Split the year-over-year change in personnel cost per department and region into volume and rate effects.

    Volume is the change in FTE-months at the prior year's cost per FTE-month; rate is the remainder. This
    separates savings due to vacancies from savings due to lower pay.
    """
    is_current = period.covers()
    is_prior = period.year_before.covers()
    period_totals = (
        books.headcount.filter(f"{is_current} OR {is_prior}")
        .groupBy("department_id", "region_id")
        .agg(
            total("fte", is_prior).alias("prior_fte_months"),
            total("fte", is_current).alias("current_fte_months"),
            total("total_personnel_cost_usd", is_prior).alias("prior_cost_usd"),
            total("total_personnel_cost_usd", is_current).alias("current_cost_usd"),
        )
        .join(books.departments, "department_id", "left_semi")
        .join(books.regions, "region_id", "left_semi")
    )
    cost_change = F.expr("current_cost_usd - prior_cost_usd")
    volume_effect = safe_divide(
        "(current_fte_months - prior_fte_months) * prior_cost_usd",
        "prior_fte_months",
        2,
    )
    effects = period_totals.withColumn(
        "volume_effect_usd", F.coalesce(volume_effect, cost_change)
    )
    return conform_to_schema(
        effects.withColumn("rate_effect_usd", cost_change - F.col("volume_effect_usd")),
        COST_BRIDGE_SCHEMA,
    )


def project_personnel_cost(
    books: Books, close: Close, policy: PayPolicy = DEFAULT_PAY_POLICY
) -> DataFrame:
    """Project the closing roster's fully loaded monthly cost through the next fiscal year, with no hires or attrition.

    Employees with multiple rows in the closing month are deduplicated to the row with the highest base salary.
    """
    # Spark also applies the row_number = 1 filter before the shuffle, so heavily duplicated keys do not cause skew.
    dedup_window = Window.partitionBy("employee_id").orderBy(
        F.desc("monthly_base_salary_usd"),
        F.desc_nulls_last("bonus_accrual_usd"),
        F.asc_nulls_last("department_id"),
        F.asc_nulls_last("region_id"),
    )
    roster = (
        books.headcount.filter(
            f"{in_list('month_start', close.month)} AND monthly_base_salary_usd IS NOT NULL"
        )
        .withColumn("preference", F.row_number().over(dedup_window))
        .filter("preference = 1")
    )
    horizon = Period(
        add_months(close.month, 1), close.calendar.year(close.fiscal_year + 1).last
    )
    merit_multiplier = f"IF(month_start > {literal(close.plan_year.last)}, {literal(1 + policy.merit_increase)}, 1)"
    projected = (
        roster.selectExpr("*", f"explode(sequence(1, {horizon.months})) AS later")
        .withColumn("month_start", F.expr("add_months(month_start, later)"))
        .withColumns(
            {
                "monthly_base_salary_usd": round_to_cents(
                    f"monthly_base_salary_usd * {merit_multiplier}"
                ),
                "bonus_accrual_usd": round_to_cents(
                    f"coalesce(bonus_accrual_usd, 0) * {merit_multiplier}"
                ),
            }
        )
        .withColumns(
            {
                "benefits_usd": round_to_cents(
                    f"monthly_base_salary_usd * {literal(policy.benefits)}"
                ),
                "payroll_taxes_usd": round_to_cents(
                    f"monthly_base_salary_usd * {literal(policy.payroll_taxes)}"
                ),
            }
        )
        .withColumn(
            "total_personnel_cost_usd",
            F.expr(
                "monthly_base_salary_usd + bonus_accrual_usd + benefits_usd + payroll_taxes_usd"
            ),
        )
    )
    return conform_to_schema(projected, PROJECTED_COST_SCHEMA)
