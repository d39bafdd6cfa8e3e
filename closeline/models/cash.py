"""Forecast cash collections and write-offs for open receivables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.chart import UNKNOWN
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.joins import lookup_join
from closeline.functions.money import round_to_cents, total
from closeline.operators.receivables import current_invoices
from closeline.periods import Close
from closeline.sources.books import Books
from closeline.workspace import materialize

RISK_TIERS = ("A", "B", "C")
TIER_COLUMN = "credit_risk_tier"

# Pseudo-count of invoices used to shrink each tier's daily payment rate toward the pooled rate of all tiers.
POOLING_INVOICES = 20

CASH_FORECAST_SCHEMA = """week_no int, week_start date, week_end date, credit_risk_tier string, opening_ar_usd decimal(18,2),
    expected_receipts_usd decimal(18,2), expected_write_offs_usd decimal(18,2), closing_ar_usd decimal(18,2)"""


def forecast_collections(
    books: Books, close: Close, write_off_days: int = 365
) -> DataFrame:
    """Forecast the runoff of receivables open at the close, by week and credit tier.

    A Kaplan-Meier curve per tier estimates the share of invoices still unpaid at each age, treating
    open invoices as right-censored. Each open balance is projected along that curve from its current
    age. Amounts unpaid `write_off_days` after the due date are written off, immediately if already that
    old. The forecast runs until the last invoice is settled, and each week reconciles to the cent.

    Payments after the close are ignored, so an earlier close date gives a backtest. An invoice without
    a due date is aged from its issue date, and one with neither date is treated as uncollectible.
    """
    aging = materialize(_aggregate_invoices_by_age(books, close, write_off_days))
    weekly_flows = _forecast_weekly_flows(aging, write_off_days)
    week_window = Window.partitionBy(TIER_COLUMN).orderBy("week_no")
    tier_window = Window.partitionBy(TIER_COLUMN)
    later_weeks_window = tier_window.orderBy(F.desc("week_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_totals = {
        "at_close": F.sum("balance").over(tier_window),
        "lost": F.sum("write_off").over(tier_window),
        **{
            f"later_{flow}": F.coalesce(F.sum(flow).over(later_weeks_window), F.lit(0))
            for flow in ("receipt", "write_off")
        },
    }
    # Round the running balances rather than the flows so that weekly amounts reconcile exactly.
    balances = weekly_flows.withColumns(window_totals).withColumns(
        {
            "uncollected": round_to_cents("lost + later_receipt"),
            "written_off": round_to_cents("lost - later_write_off"),
        }
    )
    prior_week_columns = {
        "uncollected_before": F.coalesce(
            F.lag("uncollected").over(week_window), "at_close"
        ),
        "written_off_before": F.lag("written_off", 1, 0).over(week_window),
    }
    flows = balances.withColumns(prior_week_columns).selectExpr(
        "*",
        f"date_add({literal(close.day)}, 7 * week_no - 6) AS week_start",
        f"date_add({literal(close.day)}, 7 * week_no) AS week_end",
        "uncollected_before - written_off_before AS opening_ar_usd",
        "uncollected_before - uncollected AS expected_receipts_usd",
        "written_off - written_off_before AS expected_write_offs_usd",
        "uncollected - written_off AS closing_ar_usd",
    )
    return conform_to_schema(
        flows.filter("opening_ar_usd > 0"), CASH_FORECAST_SCHEMA
    ).orderBy("week_no", TIER_COLUMN)


def _forecast_weekly_flows(aging: DataFrame, write_off_days: int) -> DataFrame:
    """Return the expected `receipt`, `write_off` and `balance` reaching write-off age per tier and week, without gaps."""

    def week_number_sql(target_age: str) -> str:
        return f"int(greatest(ceil(({target_age} - age) / 7), 1)) AS week_no"

    balances = (
        aging.filter("balance > 0")
        .join(_fit_payment_curves(aging), TIER_COLUMN)
        .selectExpr(
            "*",
            "balance / coalesce(array_min(filter(curve, step -> step.age <= age).unpaid), 1) AS exposure",
        )
    )
    receipts = balances.selectExpr(
        "*", "explode(filter(curve, step -> step.age > age)) AS step"
    ).selectExpr(
        TIER_COLUMN, week_number_sql("step.age"), "exposure * step.paying AS receipt"
    )
    write_offs = balances.selectExpr(
        TIER_COLUMN,
        week_number_sql(str(write_off_days)),
        "exposure * coalesce(array_min(curve.unpaid), 1) AS write_off",
        "balance",
    )
    min_age_by_tier = (
        aging.filter("balance > 0").groupBy(TIER_COLUMN).agg(F.min("age").alias("age"))
    )
    week_spine = min_age_by_tier.selectExpr(
        TIER_COLUMN, week_number_sql(str(write_off_days))
    ).selectExpr(TIER_COLUMN, "explode(sequence(1, week_no)) AS week_no")
    flows = union_by_name([receipts, write_offs, week_spine]).groupBy(
        TIER_COLUMN, "week_no"
    )
    return flows.agg(
        *[F.sum(name).alias(name) for name in ("receipt", "write_off", "balance")]
    )


def _aggregate_invoices_by_age(
    books: Books, close: Close, max_age_days: int
) -> DataFrame:
    """Aggregate the `paid` count, `last_seen` (paid or censored) count and open `balance` by tier and days past due."""
    close_date = literal(close.day)
    normalized_tier = f"upper(trim({TIER_COLUMN}))"
    tiers = books.customers.selectExpr(
        "customer_id", f"{normalized_tier} AS {TIER_COLUMN}"
    ).filter(in_list(TIER_COLUMN, *RISK_TIERS))
    columns = (
        TIER_COLUMN,
        "issue_date",
        "due_date",
        "paid_date",
        "invoice_amount_usd",
        "outstanding_usd",
    )
    age_sql = f"coalesce(datediff(least(paid_date, {close_date}), coalesce(due_date, issue_date)), {max_age_days})"
    return (
        current_invoices(
            lookup_join(books.invoices, tiers, "customer_id", "left"), *columns
        )
        .filter(f"(issue_date > {close_date}) IS NOT TRUE")
        .fillna(UNKNOWN, TIER_COLUMN)
        .selectExpr(
            "*",
            f"(paid_date <= {close_date}) IS TRUE AS is_paid",
            "IF(is_paid, 0, IF(paid_date IS NULL, outstanding_usd, invoice_amount_usd)) AS balance",
        )
        .filter(
            "balance > 0 OR (is_paid AND invoice_amount_usd > 0 AND coalesce(due_date, issue_date) IS NOT NULL)"
        )
        .groupBy(TIER_COLUMN, F.expr(f"least({age_sql}, {max_age_days}) AS age"))
        .agg(
            F.expr(f"count_if(is_paid AND {age_sql} <= {max_age_days}) AS paid"),
            F.expr("count(*) AS last_seen"),
            total("balance").alias("balance"),
        )
    )


def _fit_payment_curves(aging: DataFrame) -> DataFrame:
    """Fit a survival `curve` per tier, with the shares `paying` and still `unpaid` at each `age` with any payment."""
    age_spine = aging.select(
        "age", F.explode(F.lit([*RISK_TIERS, UNKNOWN])).alias(TIER_COLUMN)
    )
    at_risk_window = Window.partitionBy(TIER_COLUMN).orderBy(F.desc("age"))
    age_window = Window.partitionBy("age")
    # Add 1 to the denominator to keep every rate below 1, so that no survival curve reaches zero.
    pooled_rate = F.sum("paid").over(age_window) / (
        F.sum("at_risk").over(age_window) + 1
    )
    hazard_rate_sql = (
        f"(paid + {POOLING_INVOICES} * pooled_rate) / (at_risk + {POOLING_INVOICES})"
    )
    return (
        union_by_name([aging, age_spine])
        .groupBy(TIER_COLUMN, "age")
        .agg(
            F.expr("coalesce(sum(paid), 0) AS paid"),
            F.expr("coalesce(sum(last_seen), 0) AS last_seen"),
        )
        .withColumn("at_risk", F.sum("last_seen").over(at_risk_window))
        .withColumn("pooled_rate", pooled_rate)
        .withColumn("rate", F.expr(hazard_rate_sql))
        .withColumn(
            "unpaid",
            F.product(1 - F.col("rate")).over(
                Window.partitionBy(TIER_COLUMN).orderBy("age")
            ),
        )
        .withColumn("paying", F.expr("unpaid / (1 - rate) * rate"))
        .groupBy(TIER_COLUMN)
        .agg(
            F.expr(
                "collect_list(IF(rate > 0, struct(age, paying, unpaid), NULL)) AS curve"
            )
        )
    )
