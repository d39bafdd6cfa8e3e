"""Spreading pooled costs over projects, departments and customers. Every pool is used up exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import safe_divide, ratio, total
from closeline.functions.ordering import with_rank
from closeline.operators import ledger, pnl
from closeline.periods import Period
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.workspace import materialize

UNALLOCATED = "UNALLOCATED"
COST_POOL_KEYS = ["month_start", "region_id"]

LABOR_SCHEMA = """month_start date, region_id string, project_id string, billable_hours decimal(18,2),
    labor_cost_usd decimal(18,2)"""

PROFITABILITY_SCHEMA = """customer_id string, revenue_usd decimal(18,2), direct_cost_usd decimal(18,2),
    shared_cost_usd decimal(18,2), gross_profit_usd decimal(18,2), gross_margin_pct decimal(18,4)"""


def allocate_services_labor(books: Books) -> DataFrame:
    """Charge projects their billable hours at the month's and region's payroll per available hour.

    Internal and bench time is not forced into project margins: the rest of the payroll, rounding
    included, stays on a row for the project 'UNALLOCATED'. Rows count as delivered.
    """
    payroll = books.headcount.filter(
        in_list("department_id", books.chart.services_department)
    )
    pools = (
        union_by_name(
            [
                payroll.selectExpr(
                    *COST_POOL_KEYS, "true AS is_payroll", "total_personnel_cost_usd"
                ),
                books.utilization.select(*COST_POOL_KEYS, "available_hours"),
            ]
        )
        .groupBy(*COST_POOL_KEYS)
        .agg(
            F.expr("count(is_payroll) > 0 AS is_staffed"),
            total("total_personnel_cost_usd").alias("cost"),
            total("available_hours").alias("capacity"),
        )
        .join(books.regions, "region_id", "left_semi")
    )
    # Used twice, and safe to broadcast: it has at most one row per calendar month and known region.
    pools = materialize(pools)
    # The join below would add this filter to one use of the charges only. Stated here, both share one scan.
    charges = (
        books.project_financials.filter(
            "month_start IS NOT NULL AND region_id IS NOT NULL"
        )
        .join(books.regions, "region_id", "left_semi")
        .groupBy(*COST_POOL_KEYS, "project_id")
        .agg(total("billable_hours").alias("billable_hours"))
        .join(F.broadcast(pools), COST_POOL_KEYS, "left")
        .withColumn(
            "labor_cost_usd",
            F.when(
                F.expr("capacity > 0"),
                safe_divide("billable_hours * cost", "capacity", 2),
            ).otherwise(0),
        )
    )
    remainders = (
        pools.filter("is_staffed")
        .join(
            charges.groupBy(*COST_POOL_KEYS).agg(
                total("labor_cost_usd").alias("charged")
            ),
            COST_POOL_KEYS,
            "left",
        )
        .selectExpr(
            *COST_POOL_KEYS,
            f"{literal(UNALLOCATED)} AS project_id",
            "cost - coalesce(charged, 0) AS labor_cost_usd",
        )
    )
    return conform_to_schema(union_by_name([charges, remainders]), LABOR_SCHEMA)


def allocate_shared_services(books: Books) -> DataFrame:
    """Load the cost of shared departments onto the others by FTE, per month and region.

    Shared departments also serve each other, so their costs are simultaneous equations. With one
    weight per department these have a closed solution. An operating department receives its weight
    times `rate`, which is all shared cost over all operating weight. A shared department's rate is
    lower by the part that it supplies itself: `own + weight * rate` over the weight of everybody.
    Where no operating department has staff, nothing moves. Rows count as delivered.
    """
    weights = (
        books.headcount.filter("fte > 0")
        .groupBy(*COST_POOL_KEYS, "department_id")
        .agg(total("fte").alias("fte"))
    )
    pool = Window.partitionBy(*COST_POOL_KEYS)
    operating_rate = "double(shared_cost) / operating_weight"
    # Over one denominator, so that the subtraction is done in exact decimals.
    shared_rate = """double(shared_cost * (whole_weight - fte) - own * operating_weight)
        / (operating_weight * whole_weight)"""
    return (
        _compute_direct_costs(books)
        .join(weights, [*COST_POOL_KEYS, "department_id"], "left")
        .withColumns(
            {
                "shared_cost": F.expr("sum(IF(is_shared, own, 0))").over(pool),
                "operating_weight": F.expr("sum(IF(is_shared, NULL, fte))").over(pool),
                "whole_weight": F.sum("fte").over(pool),
            }
        )
        .selectExpr(
            *COST_POOL_KEYS,
            "department_id",
            "double(own) AS own_cost",
            f"coalesce(fte * IF(is_shared, {shared_rate}, {operating_rate}), 0) AS received_cost",
            "IF(is_shared AND operating_weight > 0, 0, own_cost + received_cost) AS loaded_cost",
        )
    )


def compute_customer_profitability(books: Books, period: Period) -> DataFrame:
    """Gross profit per customer id in the ledger, after a share of the cost of revenue that names no customer.

    Customers with positive revenue share that pool in proportion to revenue, by the largest-remainder
    method: shares are floored to cents and the cents left over go to the largest remainders. Each
    entry counts once.
    """
    accounts = books.accounts.filter(
        in_list("statement_section", chart.REVENUE, chart.COST_OF_REVENUE)
    )
    postings = books.ledger.filter(period.covers()).join(accounts, "account_id")
    sums = materialize(
        ledger.deduplicate_entries(
            postings, "customer_id", "amount_usd", f"{pnl.IS_REVENUE} AS is_revenue"
        )
        .groupBy("customer_id")
        .agg(
            total("amount_usd", "is_revenue").alias("revenue_usd"),
            total("amount_usd", "NOT is_revenue").alias("direct_cost_usd"),
        )
    )
    pool, basis = sums.agg(
        total("direct_cost_usd", "customer_id IS NULL"),
        F.expr(
            "coalesce(sum(revenue_usd) FILTER (WHERE customer_id IS NOT NULL AND revenue_usd > 0), 1)"
        ),
    ).first()

    # In cents, a customer's exact share is claim / basis_cents.
    basis_cents = literal(basis.scaleb(2).quantize(1))
    claim = f"CAST(greatest(revenue_usd, 0) * 100 AS decimal(18,0)) * {literal(pool.scaleb(2).quantize(1))}"
    floored = sums.filter("customer_id IS NOT NULL").selectExpr(
        "*",
        f"pmod({claim}, {basis_cents}) AS remainder",
        f"({claim} - remainder) div {basis_cents} AS whole_cents",
    )
    shared = with_rank(
        floored, [F.desc("remainder"), "customer_id"], "turn", total_of="remainder"
    ).selectExpr(
        "*",
        f"(whole_cents + IF(turn <= grand_total div {basis_cents}, 1, 0)) * 0.01 AS shared_cost_usd",
        "revenue_usd - direct_cost_usd - shared_cost_usd AS gross_profit_usd",
    )
    return conform_to_schema(
        shared.withColumn("gross_margin_pct", ratio("gross_profit_usd", "revenue_usd")),
        PROFITABILITY_SCHEMA,
    )


def _compute_direct_costs(books: Books) -> DataFrame:
    """For each month and region with costs, every department with its `own` cost and whether it `is_shared`."""
    is_shared = in_list("function_group", books.chart.shared_function)
    every_department = books.table(schema.DEPARTMENTS).selectExpr(
        f"collect_list(struct(department_id, {is_shared} AS is_shared))"
    )
    return (
        pnl.cells(books, books.ledger, "month_start")
        .filter(f"NOT {pnl.IS_REVENUE}")
        .groupBy(*COST_POOL_KEYS, "department_id")
        .agg(total("amount_usd").alias("cost"))
        .groupBy(*COST_POOL_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(department_id, cost))) AS costs"
            )
        )
        .withColumn("departments", every_department.scalar())
        .selectExpr(*COST_POOL_KEYS, "costs", "inline(departments)")
        .withColumn("own", F.expr("coalesce(costs[department_id], 0)"))
    )
