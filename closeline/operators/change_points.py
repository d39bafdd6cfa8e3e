"""Detect change points in monthly cost ratios and utilization to identify when business events occurred."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, month_index, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import (
    MONTHS_PER_YEAR,
    safe_divide,
    round_to_cents,
    total,
)
from closeline.functions.segmentation import LEVEL_TYPE, segment_by_level
from closeline.operators import pnl
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.workspace import materialize

UTILIZATION = "utilization"
SERIES_KEYS = ["metric", "region_id"]

# A new segment must improve the fit by four times the typical monthly change and last at least two months.
PENALTY = 4
MIN_MONTHS = 2

LEVELS_SCHEMA = f"""metric string, region_id string, first_month date, last_month date, months int, level {LEVEL_TYPE},
    level_change {LEVEL_TYPE}"""

IMPACTS_SCHEMA = f"""{LEVELS_SCHEMA}, is_current boolean, regions_shifted int, favorable_impact_usd decimal(18,2),
    annual_impact_usd decimal(18,2)"""


def compute_monthly_ratios(books: Books) -> DataFrame:
    """Compute the `ratio` for each `metric` per month and known region, plus an 'ALL' rollup, to six decimal places.

    Utilization uses raw hours. The other metrics are the cost accounts a region has ever posted to, using
    deduplicated entries: subscription costs are divided by subscription revenue, and other costs by total
    revenue. Every month with a positive denominator is included, even if it has no cost.
    """
    return _compute_ratio_components(books).select(*SERIES_KEYS, "month_start", "ratio")


def levels(
    ratios: DataFrame, penalty: int | Decimal = PENALTY, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Split each `compute_monthly_ratios` series into constant-level segments, with the change from the prior level.

    Levels are medians, so a single outlier neither shifts a level nor starts a segment. See `segment_by_level`.
    """
    segments = segment_by_level(
        ratios, SERIES_KEYS, "month_start", "ratio", penalty, min_months
    )
    column_renames = {
        "first": "first_month",
        "last": "last_month",
        "length": "months",
        "change": "level_change",
    }
    return conform_to_schema(segments.withColumnsRenamed(column_renames), LEVELS_SCHEMA)


def compute_shift_impacts(
    books: Books, penalty: int | Decimal = PENALTY, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Compute the profit impact of each shift found by `levels`, both over the new segment and annualized.

    Cost shifts are multiplied by the revenue in the ratio's denominator. Utilization shifts are multiplied by
    available hours and the region's realized project rate for those months; the impact is null if no hours were billed.
    Levels are medians, so a single outlier has no impact. `is_current` marks the latest segment in a series.
    `regions_shifted` counts the regions where the metric shifted in the same direction within one month,
    which distinguishes company-wide events, such as a vendor price change, from local ones.
    """
    ratio_components = materialize(_compute_ratio_components(books))
    shifts = levels(ratio_components, penalty, min_months).filter("level_change <> 0")
    monthly_billings = (
        _add_company_wide_rows(
            books.project_financials.join(books.regions, "region_id", "left_semi")
        )
        .groupBy("region_id", "month_start")
        .agg(
            total("revenue_usd").alias("billed_usd"),
            total("billable_hours").alias("billed_hours"),
        )
    )
    is_in_segment = "month_start BETWEEN first_month AND last_month"
    utilization_impact = F.when(
        F.col("metric") == UTILIZATION,
        safe_divide("excess * billed_usd", "billed_hours", 2),
    )
    regions_shifted_sql = f"""size(collect_set(nullif(region_id, {literal(chart.ALL)})) OVER (PARTITION BY metric, level_change > 0
        ORDER BY {month_index("first_month")} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)) AS regions_shifted"""
    impacts = (
        shifts.join(
            ratio_components.join(
                monthly_billings, ["region_id", "month_start"], "left"
            ),
            SERIES_KEYS,
        )
        .groupBy(*shifts.columns)
        .agg(
            *[
                total(column, is_in_segment).alias(column)
                for column in ("whole", "billed_usd", "billed_hours")
            ],
            F.expr("max(month_start) = last_month AS is_current"),
        )
        # Cast to a narrower decimal so the product stays exact and is rounded only once.
        .withColumn(
            "excess", round_to_cents("CAST(level_change AS decimal(19,6)) * whole")
        )
        .withColumn(
            "favorable_impact_usd", utilization_impact.otherwise(-F.col("excess"))
        )
        .withColumn(
            "annual_impact_usd",
            safe_divide(f"favorable_impact_usd * {MONTHS_PER_YEAR}", "months", 2),
        )
        .selectExpr("*", regions_shifted_sql)
    )
    return conform_to_schema(impacts, IMPACTS_SCHEMA)


def _compute_ratio_components(books: Books) -> DataFrame:
    """Return the `compute_monthly_ratios` output plus each ratio's numerator (`part`) and denominator (`whole`)."""
    entries = books.ledger.select(
        "entry_id", "month_start", *CODE_COLUMNS, "amount_usd"
    ).distinct()
    account_totals = materialize(
        _add_company_wide_rows(pnl.cells(books, entries, "month_start"))
        .groupBy(
            "region_id", "month_start", "account_id", "pnl_line", "statement_section"
        )
        .agg(total("amount_usd").alias("amount_usd"))
    )
    revenue = account_totals.groupBy("region_id", "month_start").agg(
        total("amount_usd", in_list("pnl_line", chart.SUBSCRIPTION_REVENUE)).alias(
            "subscription_revenue"
        ),
        total("amount_usd", pnl.IS_REVENUE).alias("revenue"),
    )
    costs = account_totals.filter(f"NOT {pnl.IS_REVENUE}")
    cost_components = (
        costs.select("region_id", "account_id", "pnl_line")
        .distinct()
        .join(revenue, "region_id")
        .join(
            costs.drop("pnl_line"), ["region_id", "account_id", "month_start"], "left"
        )
        .selectExpr(
            "account_id AS metric",
            "region_id",
            "month_start",
            "coalesce(amount_usd, 0) AS part",
            f"IF({in_list('pnl_line', chart.COST_OF_SUBSCRIPTION)}, subscription_revenue, revenue) AS whole",
        )
    )
    utilization_components = (
        _add_company_wide_rows(
            books.utilization.join(books.regions, "region_id", "left_semi")
        )
        .groupBy(F.lit(UTILIZATION).alias("metric"), "region_id", "month_start")
        .agg(
            total("billable_hours").alias("part"),
            total("available_hours").alias("whole"),
        )
    )
    # Divide the remainder separately to preserve precision even when revenue is only a few cents.
    ratio = F.expr("part div whole") + safe_divide("part % whole", "whole", 6)
    return (
        union_by_name([cost_components, utilization_components])
        .filter("whole > 0")
        .withColumn("ratio", ratio.cast(LEVEL_TYPE))
    )


def _add_company_wide_rows(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "region_id", F.expr(f"explode(array(region_id, {literal(chart.ALL)}))")
    )
