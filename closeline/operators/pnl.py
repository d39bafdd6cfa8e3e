"""Income statements for actuals, budget and forecast.

Source rows are not deduplicated, and all plan versions of a scenario are summed. Rows with an unknown
account, department or region are dropped. Costs are stored and reported as positive amounts. Summaries
pre-aggregate the facts by dimension key, so the dimension joins only process a few thousand rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, month_diff, in_list
from closeline.functions.frames import conform_to_schema
from closeline.functions.money import ratio, total, total_or_null
from closeline.periods import CALENDAR_YEARS, Close, FiscalCalendar
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.sources.schema import LEDGER, PLAN, Table

DETAIL_SCHEMA = """month_start date, scenario string, account_id string, account_code int, account_name string,
    statement_section string, pnl_line string, sort_order int, department_id string, department_name string,
    function_group string, region_id string, region_name string, business_line string, customer_id string,
    project_id string, amount_usd decimal(18,2)"""

STATEMENT_SCHEMA = """subscription_revenue_usd decimal(18,2), services_revenue_usd decimal(18,2),
    total_revenue_usd decimal(18,2), cost_of_subscription_usd decimal(18,2), cost_of_services_usd decimal(18,2),
    gross_profit_usd decimal(18,2), gross_margin_pct decimal(18,4), sales_marketing_usd decimal(18,2),
    research_development_usd decimal(18,2), general_administrative_usd decimal(18,2),
    adjusted_ebitda_usd decimal(18,2), adjusted_ebitda_margin_pct decimal(18,4),
    depreciation_amortization_usd decimal(18,2), operating_income_usd decimal(18,2)"""

TRENDS_SCHEMA = """account_id string, department_id string, region_id string, month_start date, amount_usd decimal(18,2),
    ytd_usd decimal(18,2), ttm_usd decimal(18,2), prior_year_usd decimal(18,2), growth_pct decimal(18,4)"""

LINE_ITEMS = {
    "subscription_revenue_usd": chart.SUBSCRIPTION_REVENUE,
    "services_revenue_usd": chart.SERVICES_REVENUE,
    "cost_of_subscription_usd": chart.COST_OF_SUBSCRIPTION,
    "cost_of_services_usd": chart.COST_OF_SERVICES,
    "sales_marketing_usd": chart.SALES_MARKETING,
    "research_development_usd": chart.RESEARCH_DEVELOPMENT,
    "general_administrative_usd": chart.GENERAL_ADMINISTRATIVE,
    "depreciation_amortization_usd": chart.DEPRECIATION,
}

# Each subtotal is revenue minus the listed statement sections.
SUBTOTALS = {
    "total_revenue_usd": (),
    "gross_profit_usd": (chart.COST_OF_REVENUE,),
    "adjusted_ebitda_usd": (chart.COST_OF_REVENUE, chart.OPERATING_EXPENSE),
    "operating_income_usd": (
        chart.COST_OF_REVENUE,
        chart.OPERATING_EXPENSE,
        chart.NON_CASH_EXPENSE,
    ),
}

PERIOD_MONTHS = {"Year": 12, "Half": 6, "Quarter": 3, "Month": 1}

IS_REVENUE = in_list("statement_section", chart.REVENUE)


def union_scenario_lines(books: Books) -> DataFrame:
    """Union ledger and plan rows. Plan rows have no customer or project, so those IDs are empty strings."""
    common_columns = ["month_start", *CODE_COLUMNS, "business_line", "amount_usd"]
    actuals_df = books.ledger.selectExpr(
        *common_columns,
        f"{literal(chart.ACTUAL)} AS scenario",
        "customer_id",
        "project_id",
    )
    return actuals_df.unionByName(
        books.plan.selectExpr(
            *common_columns, "scenario", "'' AS customer_id", "'' AS project_id"
        )
    )


def aggregate_by_codes(books: Books) -> dict[Table, DataFrame]:
    """Aggregate the ledger and plans by month and dimension keys, including unknown keys. Other columns are null.

    Statements, variances and tie-outs give the same results on these aggregates as on the source rows,
    so a job that needs several of them can materialize the aggregates and scan the fact tables once.
    """
    total_amount = total_or_null("amount_usd").alias("amount_usd")
    return {
        LEDGER: conform_to_schema(
            books.ledger.groupBy("month_start", *CODE_COLUMNS).agg(total_amount),
            LEDGER.ddl,
        ),
        PLAN: conform_to_schema(
            books.plan.groupBy("scenario", "month_start", *CODE_COLUMNS).agg(
                total_amount
            ),
            PLAN.ddl,
        ),
    }


def cells(books: Books, lines_df: DataFrame, *group_columns: str) -> DataFrame:
    """Sum `amount_usd` by account, department, region and `group_columns`, then inner join the dimensions."""
    return books.coded(
        lines_df.groupBy(*group_columns, *CODE_COLUMNS).agg(
            total("amount_usd").alias("amount_usd")
        )
    )


def build_measure(name: str, condition: str = "true") -> Column:
    """Build the aggregate expression for the line item or subtotal column `name` over rows matching `condition`."""
    if name in LINE_ITEMS:
        return total(
            "amount_usd", f"{condition} AND {in_list('pnl_line', LINE_ITEMS[name])}"
        )
    in_subtotal = in_list("statement_section", chart.REVENUE, *SUBTOTALS[name])
    return total(
        f"IF({IS_REVENUE}, amount_usd, -amount_usd)", f"{condition} AND {in_subtotal}"
    )


def build_statement(
    cells_df: DataFrame, *group_columns: str, also: tuple[Column, ...] = ()
) -> DataFrame:
    """Aggregate line items, subtotals and any extra measures in `also`, then derive margins from each group's totals."""
    measures = [build_measure(name).alias(name) for name in (*LINE_ITEMS, *SUBTOTALS)]
    margins = {
        "gross_margin_pct": ratio("gross_profit_usd", "total_revenue_usd"),
        "adjusted_ebitda_margin_pct": ratio("adjusted_ebitda_usd", "total_revenue_usd"),
    }
    return cells_df.groupBy(*group_columns).agg(*measures, *also).withColumns(margins)


def build_scenario_detail(books: Books) -> DataFrame:
    """Enrich ledger and plan rows with account, department and region attributes, without a shuffle."""
    return conform_to_schema(books.coded(union_scenario_lines(books)), DETAIL_SCHEMA)


def build_monthly_statement(books: Books) -> DataFrame:
    """Build the income statement per month and scenario."""
    monthly_df = build_statement(
        cells(books, union_scenario_lines(books), "month_start", "scenario"),
        "month_start",
        "scenario",
    )
    return conform_to_schema(
        monthly_df, f"month_start date, scenario string, {STATEMENT_SCHEMA}"
    )


def compare_scenarios(monthly_df: DataFrame, start_month: date) -> DataFrame:
    """Return `build_monthly_statement` rows from `start_month` onward, sorted by month and scenario."""
    return monthly_df.filter(f"month_start >= {literal(start_month)}").orderBy(
        "month_start", "scenario"
    )


def build_period_statement(
    books: Books, calendar: FiscalCalendar = CALENDAR_YEARS
) -> DataFrame:
    """Build the income statement per scenario and fiscal year, half and quarter, and count the months with data."""
    monthly_df = cells(books, union_scenario_lines(books), "month_start", "scenario")
    periods_df = _explode_periods(monthly_df, calendar, "Year", "Half", "Quarter")
    months_present = F.expr(
        "bit_count(bit_or(shiftleft(1, month(month_start)))) AS months_present"
    )
    return conform_to_schema(
        build_statement(
            periods_df,
            "scenario",
            "period_type",
            "period_start",
            also=(months_present,),
        ),
        f"scenario string, period_type string, period_start date, months_present int, {STATEMENT_SCHEMA}",
    )


def compute_revenue_mix(
    books: Books, calendar: FiscalCalendar = CALENDAR_YEARS
) -> DataFrame:
    """Compute the subscription and services shares of actual revenue, per month and per fiscal year."""
    revenue_df = cells(books, books.ledger, "month_start").filter(IS_REVENUE)
    measure_names = (
        "subscription_revenue_usd",
        "services_revenue_usd",
        "total_revenue_usd",
    )
    return (
        _explode_periods(revenue_df, calendar, "Month", "Year")
        .groupBy("period_type", "period_start")
        .agg(*[build_measure(name).alias(name) for name in measure_names])
        .withColumns(
            {
                "subscription_share": ratio(
                    "subscription_revenue_usd", "total_revenue_usd"
                ),
                "services_share": ratio("services_revenue_usd", "total_revenue_usd"),
            }
        )
    )


def build_monthly_series(books: Books, close: Close) -> DataFrame:
    """Build monthly actuals per account, department and region from the first posting to the close, zero-filling gaps."""
    actuals_df = cells(
        books,
        books.ledger.filter(f"month_start <= {literal(close.month)}"),
        "month_start",
    )
    next_posted_month = F.lead("month_start").over(
        Window.partitionBy(*CODE_COLUMNS).orderBy("month_start")
    )
    gap_months = month_diff(
        "month_start", f"coalesce(add_months(next_posted, -1), {literal(close.month)})"
    )
    return (
        actuals_df.withColumn("next_posted", next_posted_month)
        .selectExpr("*", f"explode(sequence(0, {gap_months})) AS later")
        .selectExpr(
            *CODE_COLUMNS,
            "add_months(month_start, later) AS month_start",
            "IF(later = 0, amount_usd, 0) AS amount_usd",
        )
    )


def compute_trailing_trends(books: Books, close: Close) -> DataFrame:
    """Compute year-to-date, trailing-twelve-month and year-over-year actuals for every series and month."""
    series_window = Window.partitionBy(*CODE_COLUMNS).orderBy("month_start")
    ytd_window = Window.partitionBy(
        *CODE_COLUMNS, F.expr(close.calendar.start_of(12))
    ).orderBy("month_start")
    trends_df = build_monthly_series(books, close).withColumns(
        {
            "ytd_usd": F.sum("amount_usd").over(ytd_window),
            "ttm_usd": F.sum("amount_usd").over(series_window.rowsBetween(-11, 0)),
            "prior_year_usd": F.lag("amount_usd", 12).over(series_window),
        }
    )
    return conform_to_schema(
        trends_df.withColumn(
            "growth_pct", ratio("amount_usd - prior_year_usd", "abs(prior_year_usd)")
        ),
        TRENDS_SCHEMA,
    )


def _explode_periods(
    monthly_df: DataFrame, calendar: FiscalCalendar, *period_types: str
) -> DataFrame:
    """Explode each row into one row per period type, adding `period_type` and `period_start`."""
    stack_args = ", ".join(
        f"{literal(period_type)}, {calendar.start_of(PERIOD_MONTHS[period_type])}"
        for period_type in period_types
    )
    return monthly_df.selectExpr(
        "*", f"stack({len(period_types)}, {stack_args}) AS (period_type, period_start)"
    )
