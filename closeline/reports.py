"""Read-only reports, each taking a Spark session and the directory containing the source tables.

These wrappers run each operator over the standard period for a close. For other periods, thresholds or
sources, call the operators with your own `Books`. Jobs that store their results are in
`closeline.plans` and `closeline.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from closeline.models import (
    cash,
    churn,
    forecasting,
    late_payment,
    margin_regression,
    renewal_risk,
)
from closeline.operators import (
    allocation,
    audit,
    change_points,
    controls,
    coverage,
    customers,
    dependencies,
    integrity,
    known_billing,
    kpi,
    ledger,
    pnl,
    projects,
    receivables,
    reconciliation,
    retention,
    revenue_gap,
    sketches,
    subscriptions,
    validation,
    variance,
    workforce,
)
from closeline.operators.controls import Check
from closeline.periods import DEFAULT_CLOSE, Close
from closeline.sources import schema
from closeline.sources.books import Books

# Source audit


def audit_table_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact row count of each source table."""
    return audit.count_table_rows(Books.open(spark, source))


def audit_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the schema definition and null count of each source column."""
    return audit.profile_columns(Books.open(spark, source))


def audit_sample_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return five sample rows from each source table as JSON."""
    return audit.sample_rows(Books.open(spark, source))


def audit_duplicate_grain(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in each table."""
    return audit.find_duplicate_keys(Books.open(spark, source))


def audit_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each table's primary key and the number of duplicated key values."""
    return audit.summarize_primary_keys(audit_duplicate_grain(spark, source))


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the rows and IDs that violate each foreign key."""
    return integrity.summarize_foreign_keys(Books.open(spark, source))


def audit_fk_violations(spark: SparkSession, source: str) -> DataFrame:
    """The source rows that name an account, department, region, customer or project that does not exist."""
    return integrity.find_violations(Books.open(spark, source))


def audit_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer IDs, including null, of subscription rows with no matching customer."""
    return integrity.find_subscription_orphans(Books.open(spark, source))


def audit_date_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact table's date range and number of missing months."""
    return audit.compute_date_coverage(Books.open(spark, source))


def audit_null_policy(spark: SparkSession, source: str) -> DataFrame:
    """Distinguish expected nulls, such as an unpaid invoice's payment date, from unexpected nulls."""
    return audit.check_null_policy(Books.open(spark, source))


def audit_roster_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find employees with services hours but no services payroll in a month, or vice versa."""
    return workforce.find_roster_mismatches(Books.open(spark, source))


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct values in each fact column."""
    return sketches.estimate_column_cardinality(Books.open(spark, source))


def discovered_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Discover functional dependencies in each table and count the rows that violate them."""
    return dependencies.discover_in_books(Books.open(spark, source))


def dependency_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Return source rows that violate a discovered functional dependency, with their expected values."""
    books = Books.open(spark, source)
    cells = dependencies.build_candidate_cells(books)
    return dependencies.list_exceptions(
        books, dependencies.discover_in_books(books, cells=cells), cells
    )


# Row-level validation


def validation_report(spark: SparkSession, source: str) -> DataFrame:
    """Check all six accounting identities and report the maximum difference and failing rows."""
    return validation.check_identities(Books.open(spark, source))


def check_region_weights(spark: SparkSession, source: str) -> DataFrame:
    """Check that regional revenue weights sum to 1."""
    return validation.check_identities(
        Books.open(spark, source), [validation.REGION_WEIGHTS]
    )


def check_mrr_rollforward(spark: SparkSession, source: str) -> DataFrame:
    """Check that opening MRR plus movements equals ending MRR for each subscription row."""
    return validation.check_identities(
        Books.open(spark, source), [validation.MRR_ROLLFORWARD]
    )


def check_invoice_outstanding(spark: SparkSession, source: str) -> DataFrame:
    """Check that each invoice amount equals the paid amount plus the outstanding balance."""
    return validation.check_identities(
        Books.open(spark, source), [validation.INVOICE_BALANCE]
    )


def check_personnel_cost(spark: SparkSession, source: str) -> DataFrame:
    """Check that each personnel cost is the sum of salary, bonus, benefits and taxes."""
    return validation.check_identities(
        Books.open(spark, source), [validation.PERSONNEL_COST]
    )


def check_utilization_hours(spark: SparkSession, source: str) -> DataFrame:
    """Check that billable, internal and bench hours sum to available hours."""
    return validation.check_identities(
        Books.open(spark, source), [validation.UTILIZATION_HOURS]
    )


def check_project_gross_profit(spark: SparkSession, source: str) -> DataFrame:
    """Check that gross profit equals revenue minus costs for each project and month."""
    return validation.check_identities(
        Books.open(spark, source), [validation.PROJECT_GROSS_PROFIT]
    )


def range_headcount_fte(spark: SparkSession, source: str) -> DataFrame:
    """Find headcount rows with an FTE outside (0, 1]."""
    return validation.find_out_of_range_rows(
        Books.open(spark, source), schema.HEADCOUNT
    )


def range_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Find utilization rows with negative hours or a rate outside [0, 1]."""
    return validation.find_out_of_range_rows(
        Books.open(spark, source), schema.UTILIZATION
    )


def range_invoice(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices with a negative amount or an overpayment."""
    return validation.find_out_of_range_rows(Books.open(spark, source), schema.INVOICES)


# Close controls and reconciliation


def close_control_report(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate all nine close controls as PASS or FAIL."""
    return controls.evaluate_controls(Books.open(spark, source))


def control_subscription_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Check that subscription revenue in billing matches the ledger."""
    return controls.evaluate_controls(
        Books.open(spark, source), [Check.SUBSCRIPTION_REVENUE]
    )


def control_services_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Check that project revenue matches the ledger's services revenue."""
    return controls.evaluate_controls(
        Books.open(spark, source), [Check.SERVICES_REVENUE]
    )


def control_services_labor(spark: SparkSession, source: str) -> DataFrame:
    """Check that the services department's personnel cost matches the ledger's services payroll."""
    return controls.evaluate_controls(Books.open(spark, source), [Check.SERVICES_LABOR])


def control_budget_months(spark: SparkSession, source: str) -> DataFrame:
    """Check that the budget covers twelve months."""
    return controls.evaluate_controls(Books.open(spark, source), [Check.BUDGET_MONTHS])


def control_forecast_months(spark: SparkSession, source: str) -> DataFrame:
    """Check that the forecast covers twelve months."""
    return controls.evaluate_controls(
        Books.open(spark, source), [Check.FORECAST_MONTHS]
    )


def control_invoices_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Check that the total invoiced equals total payments plus outstanding balances."""
    return controls.evaluate_controls(
        Books.open(spark, source), [Check.INVOICE_BALANCES]
    )


def control_no_negative_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Check that no subscription ends a month with negative MRR."""
    return controls.evaluate_controls(Books.open(spark, source), [Check.NEGATIVE_MRR])


def control_utilization_possible(spark: SparkSession, source: str) -> DataFrame:
    """Check that utilization rates are in range and billable hours do not exceed available hours."""
    return controls.evaluate_controls(
        Books.open(spark, source), [Check.IMPOSSIBLE_UTILIZATION]
    )


def control_fk_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Check that every foreign key value exists in its dimension table."""
    return controls.evaluate_controls(Books.open(spark, source), [Check.FOREIGN_KEYS])


def reconcile_subledger_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Find differences between each subledger and the ledger by month and customer, project or region."""
    return reconciliation.find_subledger_breaks(Books.open(spark, source))


def billed_versus_recognized(spark: SparkSession, source: str) -> DataFrame:
    """Compare each customer's billings to recognized revenue, with the deferred or unbilled balance."""
    return reconciliation.compare_billed_to_recognized(Books.open(spark, source))


def postings_against_mrr_as_known(spark: SparkSession, source: str) -> DataFrame:
    """Join each customer posting to the subscription figures as of its posting time."""
    return known_billing.join_subscriptions_as_of_posting(Books.open(spark, source))


# Ledger audit


def post_close_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the impact of postings made after the initial close on each month's P&L lines."""
    return ledger.compute_post_close_adjustments(Books.open(spark, source))


def duplicate_posting_suspects(spark: SparkSession, source: str) -> DataFrame:
    """Find suspected duplicate postings of vendor bills."""
    return ledger.find_duplicate_bills(Books.open(spark, source))


def ledger_correction_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return each correction with the root entry and net amount of its chain."""
    return ledger.resolve_correction_chains(Books.open(spark, source))


def ledger_audit_sample(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Draw a 200-point monetary-unit sample of year-to-date entries."""
    return ledger.draw_monetary_unit_sample(
        Books.open(spark, source), close.year_to_date
    )


def ledger_amount_outliers(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Find current-year entries whose amounts are outliers relative to similar entries in prior years."""
    return ledger.find_amount_outliers(Books.open(spark, source), close.plan_year.first)


# Income statement and variance


def scenario_pnl_detail(spark: SparkSession, source: str) -> DataFrame:
    """Return the union of actual, budget and forecast lines, enriched with dimension attributes."""
    return pnl.build_scenario_detail(Books.open(spark, source))


def monthly_pnl(spark: SparkSession, source: str) -> DataFrame:
    """Build the income statement per month and scenario."""
    return pnl.build_monthly_statement(Books.open(spark, source))


def pnl_scenario_comparison(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compare monthly actual, budget and forecast income statements from the start of the plan year."""
    return pnl.compare_scenarios(monthly_pnl(spark, source), close.plan_year.first)


def report_period_pnl(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Build the income statement per scenario and fiscal year, half and quarter."""
    return pnl.build_period_statement(Books.open(spark, source), close.calendar)


def report_revenue_mix(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Split actual revenue into subscriptions and services, per month and fiscal year."""
    return pnl.compute_revenue_mix(Books.open(spark, source), close.calendar)


def pnl_trailing_trends(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute year-to-date, trailing and year-over-year actuals per account, department and region."""
    return pnl.compute_trailing_trends(Books.open(spark, source), close)


def variance_ytd(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compare year-to-date actuals to budget per P&L line."""
    return variance.by_line(Books.open(spark, source), close.year_to_date)


def variance_ranking(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Rank P&L lines by year-to-date variance."""
    return variance.rank_variances(variance_ytd(spark, source, close))


def flexed_cost_variance(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Split each cost line's year-to-date variance into revenue volume and spending effects."""
    return variance.compute_flexed_cost_variance(variance_ytd(spark, source, close))


def report_variance_drilldown(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Aggregate year-to-date variance by any combination of business line, region, department and account."""
    return variance.build_variance_drilldown(
        Books.open(spark, source), close.year_to_date
    )


def variance_root_causes(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Find the ten non-overlapping slices of the business that together explain the most year-to-date variance."""
    return variance.find_root_causes(Books.open(spark, source), close.year_to_date)


def variance_cause_trends(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Return monthly variance for each root cause and the residual, classified as one-off, recurring or mixed."""
    return variance.compute_root_cause_trends(
        Books.open(spark, source), close.year_to_date
    )


def report_full_year_outlook(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compare the full-year revenue and adjusted EBITDA forecast to budget."""
    return variance.build_full_year_outlook(Books.open(spark, source), close)


def forecast_actuals_tieout(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Reconcile the closed months of the forecast to the ledger."""
    return variance.reconcile_forecast_to_actuals(
        Books.open(spark, source), close.year_to_date
    )


def forecast_revenue_coverage(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Split the revenue forecast for open months into committed revenue, renewals and required new sales."""
    return coverage.compute_forecast_coverage(Books.open(spark, source), close)


def report_revenue_gap_drivers(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compare year-to-date revenue to the prior year by segment, customer and project."""
    return variance.compute_yoy_revenue_change(
        Books.open(spark, source), close.year_to_date
    )


def revenue_gap_by_region_segment(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compare year-to-date revenue per region and segment to the prior year and the allocated budget."""
    return variance.compute_segment_variances(
        Books.open(spark, source), close.year_to_date
    )


def mrr_driver_variance(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compare this year's opening MRR, new business, expansion, contraction and churn to budget assumptions."""
    return revenue_gap.compute_driver_variance(
        Books.open(spark, source), close.year_to_date
    )


def revenue_gap_recurring_or_timing(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Break down year-to-date revenue variance by cause, each classified as recurring or timing-related."""
    return revenue_gap.attribute_revenue_gap(Books.open(spark, source), close)


# KPIs


def monthly_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue, margins, ARR, customers, FTE and utilization per month."""
    return kpi.compute_monthly_kpis(Books.open(spark, source))


def report_executive_snapshot(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Return the twelve executive summary metrics."""
    return kpi.build_executive_snapshot(Books.open(spark, source), close)


def report_margin_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Split each month's gross margin change into mix and rate effects, with hosting cost and utilization."""
    return kpi.build_margin_bridge(Books.open(spark, source))


def margin_rate_effects(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each month's margin change to hosting cost, utilization and other costs."""
    return kpi.compute_rate_effects(Books.open(spark, source))


def cost_change_points(spark: SparkSession, source: str) -> DataFrame:
    """Detect change points in monthly cost ratios and utilization by region."""
    return change_points.levels(
        change_points.compute_monthly_ratios(Books.open(spark, source))
    )


def cost_shift_impacts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the financial impact and number of affected regions for each cost ratio or utilization shift."""
    return change_points.compute_shift_impacts(Books.open(spark, source))


# Recurring revenue


def arr_bridge_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Build the monthly bridge from opening to ending ARR, with active customer counts."""
    return subscriptions.arr_bridge(Books.open(spark, source))


def arr_bridge_trend(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Return the ARR bridge from the start of the prior year."""
    return subscriptions.get_bridge_trend(
        arr_bridge_monthly(spark, source), close.plan_year.year_before.first
    )


def revenue_retention(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute twelve-month net and gross revenue retention and customer churn, per month and segment."""
    return retention.compute_twelve_month_retention(
        Books.open(spark, source), close.history(skip=12)
    )


def cohort_arr_retention(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute retained customers and ARR by monthly cohort and cohort age."""
    return retention.compute_cohort_retention(Books.open(spark, source), close)


def renewal_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize renewals due, renewals lost and missed contractual price uplift."""
    return retention.compute_renewal_outcomes(Books.open(spark, source))


def largest_arr_losses(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Return the 20 customers with the largest year-to-date ARR losses."""
    return retention.find_largest_losses(Books.open(spark, source), close.year_to_date)


# Customers


def customer_revenue_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute subscription revenue, services revenue and ARR per customer and month."""
    return customers.compute_monthly_revenue(Books.open(spark, source))


def customer_concentration(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Return the top 15 customers by trailing-twelve-month revenue, with their revenue shares."""
    return customers.compute_concentration(
        customers.compute_period_revenue(Books.open(spark, source), close.trailing())
    )


def customer_ttm_ranking(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Rank all customers by trailing-twelve-month revenue."""
    books = Books.open(spark, source)
    return customers.rank_customers(
        books, customers.compute_period_revenue(books, close.trailing())
    )


def customer_group_concentration(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Rank all corporate groups by trailing-twelve-month revenue."""
    return customers.compute_group_concentration(
        Books.open(spark, source), close.trailing()
    )


def report_segment_mix(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute trailing-twelve-month revenue and closing ARR per customer segment."""
    return customers.compute_segment_mix(Books.open(spark, source), close.trailing())


def customer_profitability(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute trailing-twelve-month gross profit per customer after allocating pooled costs."""
    return allocation.compute_customer_profitability(
        Books.open(spark, source), close.trailing()
    )


def approx_trailing_customers(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Estimate the number of distinct customers with revenue in each rolling twelve-month window."""
    return sketches.estimate_trailing_customers(
        Books.open(spark, source), close.history(skip=11)
    )


# Projects and workforce


def project_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compute life-to-date revenue, costs, margin and hourly rate per project."""
    return projects.compute_margins(Books.open(spark, source))


def project_margin_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 lowest-margin projects that meet the size threshold."""
    return projects.find_margin_exceptions(project_margin(spark, source))


def derive_services_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Derive project revenue from contract terms and compare it to booked revenue."""
    return projects.derive_revenue(Books.open(spark, source))


def derive_labor_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate services payroll to projects by hours and report the unallocated remainder."""
    return allocation.allocate_services_labor(Books.open(spark, source))


def allocate_shared_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute each department's cost after allocating shared services by FTE."""
    return allocation.allocate_shared_services(Books.open(spark, source))


def headcount_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Summarize FTE, personnel cost and services utilization per month, department and region."""
    return workforce.summarize_staffing(Books.open(spark, source))


def headcount_trend(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute total and services staffing per month from the start of the prior year."""
    books = Books.open(spark, source)
    return workforce.compute_staffing_trend(
        workforce.summarize_staffing(books),
        books.chart,
        close.plan_year.year_before.first,
    )


def headcount_rollforward(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Summarize joiners, transfers and leavers per month and department."""
    return workforce.build_headcount_rollforward(
        Books.open(spark, source), close.history(skip=1)
    )


def payroll_cost_drivers(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Split the year-over-year change in year-to-date personnel cost into staffing and pay effects."""
    return workforce.build_cost_bridge(Books.open(spark, source), close.year_to_date)


def derive_personnel_cost(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Project monthly cost per employee through next year, based on the roster at the close."""
    return workforce.project_personnel_cost(Books.open(spark, source), close)


# Receivables


def ar_aging(spark: SparkSession, source: str) -> DataFrame:
    """Return open invoices with their days past due and aging bucket."""
    return receivables.compute_aging(Books.open(spark, source))


def ar_aging_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize open receivables per aging bucket."""
    return receivables.summarize_aging(ar_aging(spark, source))


def ar_aging_history(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Summarize open receivables per aging bucket as of each past month end."""
    return receivables.build_aging_history(Books.open(spark, source), close.history())


def report_ar_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Summarize open and past-due receivables per region."""
    return receivables.summarize_by_region(Books.open(spark, source))


def report_past_due_customers(spark: SparkSession, source: str) -> DataFrame:
    """Build the collections worklist of all overdue customers, largest balance first."""
    return receivables.build_collections_worklist(Books.open(spark, source))


def report_dso(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Compute days sales outstanding from trailing-three-month revenue."""
    return receivables.compute_days_sales_outstanding(
        Books.open(spark, source), close.trailing(3)
    )


def approx_days_to_pay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate days-to-pay quantiles per invoice type, segment and credit tier."""
    return receivables.estimate_days_to_pay_quantiles(Books.open(spark, source))


def risk_concentration(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Summarize overdue receivables and underperforming projects per region and segment."""
    return receivables.compute_risk_concentration(Books.open(spark, source), close)


# Models


def churn_risk_scores(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Score each customer's twelve-month churn probability, with last year's scores as a backtest."""
    return churn.score_churn_risk(Books.open(spark, source), close)


def arr_renewal_risk_range(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Forecast the ARR range for current customers through next year, accounting for renewal risk."""
    return renewal_risk.forecast_arr_range(Books.open(spark, source), close)


def late_payment_scores(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Score the probability of late payment for each invoice in the plan year."""
    return late_payment.score_late_payment_risk(
        Books.open(spark, source), close.plan_year.first
    )


def statistical_forecast(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Forecast the plan year from ledger history, per account, department and region."""
    return forecasting.forecast_ledger(Books.open(spark, source), close)


def project_margin_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress the margins of completed projects on contract type, overruns, subcontracting and size."""
    return margin_regression.fit_margin_regression(Books.open(spark, source))


def cash_collection_forecast(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Forecast weekly receipts and write-offs for receivables that are open at the close."""
    return cash.forecast_collections(Books.open(spark, source), close)
