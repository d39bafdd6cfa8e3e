"""Revenue by customer, corporate group and segment, computed from the raw sub-ledger rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.expressions import in_list, or_unknown
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.hierarchy import find_roots
from closeline.functions.joins import find_hot_keys, lookup_join, with_group_aggregates
from closeline.functions.money import MONTHS_PER_YEAR, ratio, share_of_total, total
from closeline.functions.ordering import with_rank
from closeline.periods import Period
from closeline.sources.books import Books

MONTHLY_REVENUE_SCHEMA = """month_start date, customer_id string, customer_name string, segment string, industry string,
    region_name string, subscription_revenue_usd decimal(18,2), services_revenue_usd decimal(18,2),
    total_revenue_usd decimal(18,2), ending_arr_usd decimal(18,2)"""

CONCENTRATION_SCHEMA = """revenue_rank bigint, customer_id string, customer_name string, segment string,
    revenue_ttm_usd decimal(18,2), revenue_share decimal(18,4)"""

RANKING_SCHEMA = """revenue_rank bigint, customer_id string, customer_name string, segment string, industry string,
    region_name string, subscription_revenue_usd decimal(18,2), services_revenue_usd decimal(18,2),
    total_revenue_usd decimal(18,2), revenue_share decimal(18,4)"""

GROUPS_SCHEMA = """revenue_rank bigint, group_id string, group_name string, members bigint, revenue_ttm_usd decimal(18,2),
    revenue_share decimal(18,4)"""

SEGMENTS_SCHEMA = """segment string, customers bigint, revenue_ttm_usd decimal(18,2), revenue_share decimal(18,4),
    ending_arr_usd decimal(18,2), arr_share decimal(18,4)"""


def compute_monthly_revenue(books: Books, match_region: bool = False) -> DataFrame:
    """Return subscription revenue, services revenue and ARR per known customer, month and known region.

    By default, a customer's month fans out to each of its regions, with a row for each subscription row
    and each regional services total, wherever they were booked. A customer served from two regions
    thus appears in full under both. With `match_region`, a region shows only what was booked in it.
    """
    group_keys = [
        "customer_id",
        "month_start",
        *(["region_id"] if match_region else []),
    ]
    subscriptions_df = books.subscriptions.withColumn("is_subscription", F.lit(True))
    services_df = books.project_financials.groupBy(
        "customer_id", "month_start", "region_id"
    ).agg(
        total("revenue_usd").alias("services_total"),
        F.lit(False).alias("is_subscription"),
    )
    # Both arrays hold at most one element per region code, however many rows the customer has.
    aggregates = {
        "regions": F.collect_set("region_id"),
        "services_totals": F.collect_list("services_total"),
        "has_subscription": F.bool_or("is_subscription"),
    }
    customers_df = books.customers.select(
        "customer_id", "customer_name", "segment", "industry"
    )
    # Services are already aggregated by month, so only subscription rows can cause skew on customer_id.
    hot_keys = find_hot_keys(
        books.subscriptions.filter("customer_id IS NOT NULL"), ["customer_id"]
    )
    revenue_df = (
        lookup_join(
            with_group_aggregates(
                union_by_name([subscriptions_df, services_df]),
                group_keys,
                aggregates,
                hot_keys,
            ),
            customers_df,
            "customer_id",
            hot=hot_keys,
        )
        .filter("is_subscription OR NOT has_subscription")
        .withColumn("region_id", F.explode("regions"))
        .join(books.regions, "region_id")
        .selectExpr(
            "*",
            "explode_outer(IF(is_subscription, services_totals, array(services_total))) AS services",
        )
        .selectExpr(
            "*",
            "coalesce(recognized_revenue_usd, 0) AS subscription_revenue_usd",
            "coalesce(services, 0) AS services_revenue_usd",
            "subscription_revenue_usd + services_revenue_usd AS total_revenue_usd",
            f"coalesce(ending_mrr_usd, 0) * {MONTHS_PER_YEAR} AS ending_arr_usd",
        )
    )
    return conform_to_schema(revenue_df, MONTHLY_REVENUE_SCHEMA)


def compute_period_revenue(
    books: Books, period: Period, match_region: bool = False
) -> DataFrame:
    """Return the `compute_monthly_revenue` totals over a period per known customer, with customer attributes.

    The monthly rows are never built: the subscription and services sums are each multiplied by the
    number of times they would appear in that report.
    """
    known_regions_df = books.regions.selectExpr("region_id", "true AS is_known")
    monthly_df = (
        _aggregate_regional_activity(books)
        .filter(period.covers())
        .join(known_regions_df, "region_id", "left")
        .groupBy("customer_id", "month_start", *(["region_id"] if match_region else []))
        .agg(
            F.expr("count(is_known) AS regions"),
            F.expr("greatest(sum(subscription_rows), 1) AS subscription_lines"),
            F.expr("greatest(count_if(project_rows > 0), 1) AS services_lines"),
            total("subscription").alias("subscription"),
            total("services").alias("services"),
        )
    )
    return (
        monthly_df.filter("regions > 0")
        .groupBy("customer_id")
        .agg(
            total("subscription * (regions * services_lines)").alias(
                "subscription_revenue_usd"
            ),
            total("services * (regions * subscription_lines)").alias(
                "services_revenue_usd"
            ),
        )
        .selectExpr(
            "*", "subscription_revenue_usd + services_revenue_usd AS total_revenue_usd"
        )
        .join(books.customers, "customer_id")
    )


def sum_monthly_revenue(monthly_df: DataFrame, period: Period) -> DataFrame:
    """Sum revenue per customer over a period from already materialized `compute_monthly_revenue` output."""
    by_customer = monthly_df.filter(period.covers()).groupBy(
        "customer_id", "customer_name", "segment"
    )
    return by_customer.agg(total("total_revenue_usd").alias("total_revenue_usd"))


def compute_concentration(revenue_df: DataFrame, top: int = 15) -> DataFrame:
    """Return the `top` customers by revenue, each with its share of revenue across all customers."""
    sort_keys = [F.desc("revenue_ttm_usd"), "customer_id"]
    top_customers_df = (
        revenue_df.selectExpr(
            "customer_id",
            "customer_name",
            "segment",
            "total_revenue_usd AS revenue_ttm_usd",
        )
        .orderBy(*sort_keys)
        .limit(top)
        .withColumn("revenue_rank", F.row_number().over(Window.orderBy(*sort_keys)))
        .withColumn("grand_total", revenue_df.agg(F.sum("total_revenue_usd")).scalar())
        .withColumn("revenue_share", ratio("revenue_ttm_usd", "grand_total"))
    )
    return conform_to_schema(top_customers_df, CONCENTRATION_SCHEMA).orderBy(
        "revenue_rank"
    )


def rank_customers(books: Books, revenue_df: DataFrame) -> DataFrame:
    """Add rank and revenue share to `compute_period_revenue` output. The region comes from the customer record."""
    enriched_df = revenue_df.join(books.regions, "region_id", "left").select(
        "customer_id",
        "customer_name",
        "segment",
        "industry",
        "region_name",
        "subscription_revenue_usd",
        "services_revenue_usd",
        "total_revenue_usd",
    )
    return conform_to_schema(
        _rank_by_revenue(enriched_df, "total_revenue_usd", "customer_id"),
        RANKING_SCHEMA,
    )


def compute_group_concentration(books: Books, period: Period) -> DataFrame:
    """Return revenue, rank and share per corporate group: an ultimate parent and all its subsidiaries.

    For an ownership cycle, the lowest ID in the cycle is used as the group ID.
    """
    groups_df = (
        find_roots(books.customers, "customer_id", "parent_customer_id")
        .join(_aggregate_booked_revenue(books, period), "customer_id", "left")
        .groupBy(F.expr("root AS group_id"))
        .agg(F.expr("count(*) AS members"), total("revenue").alias("revenue_ttm_usd"))
        .join(
            books.customers.selectExpr(
                "customer_id AS group_id", "customer_name AS group_name"
            ),
            "group_id",
        )
    )
    return conform_to_schema(
        _rank_by_revenue(groups_df, "revenue_ttm_usd", "group_id"), GROUPS_SCHEMA
    )


def compute_segment_mix(books: Books, period: Period) -> DataFrame:
    """Return customer count, period revenue and ending ARR per segment, with shares of the company totals."""
    segments_df = (
        _aggregate_booked_revenue(books, period)
        .join(books.customers, "customer_id", "left")
        .groupBy(F.expr(or_unknown("segment")))
        .agg(
            F.expr("count(customer_id) AS customers"),
            total("revenue").alias("revenue_ttm_usd"),
            (total("closing_mrr") * MONTHS_PER_YEAR).alias("ending_arr_usd"),
        )
    )
    share_columns = {
        "revenue_share": share_of_total("revenue_ttm_usd"),
        "arr_share": share_of_total("ending_arr_usd"),
    }
    return conform_to_schema(segments_df.withColumns(share_columns), SEGMENTS_SCHEMA)


def _union_subledgers(books: Books) -> DataFrame:
    key_columns = ("customer_id", "month_start", "region_id")
    return union_by_name(
        [
            books.subscriptions.selectExpr(
                *key_columns,
                "true AS is_subscription",
                "recognized_revenue_usd AS revenue",
                "ending_mrr_usd",
            ),
            books.project_financials.selectExpr(
                *key_columns, "false AS is_subscription", "revenue_usd AS revenue"
            ),
        ]
    )


def _aggregate_regional_activity(books: Books) -> DataFrame:
    return (
        _union_subledgers(books)
        .groupBy("customer_id", "month_start", "region_id")
        .agg(
            F.expr("count_if(is_subscription) AS subscription_rows"),
            F.expr("count_if(NOT is_subscription) AS project_rows"),
            total("revenue", "is_subscription").alias("subscription"),
            total("revenue", "NOT is_subscription").alias("services"),
        )
    )


def _aggregate_booked_revenue(books: Books, period: Period) -> DataFrame:
    """Sum revenue from both sub-ledgers and closing MRR per customer ID, across all regions."""
    closing_mrr = total("ending_mrr_usd", in_list("month_start", period.last))
    subledgers_df = _union_subledgers(books).filter(period.covers())
    return subledgers_df.groupBy("customer_id").agg(
        total("revenue").alias("revenue"), closing_mrr.alias("closing_mrr")
    )


def _rank_by_revenue(
    df: DataFrame, revenue_column: str, tiebreak_column: str
) -> DataFrame:
    ranked_df = with_rank(
        df,
        [F.desc(revenue_column), tiebreak_column],
        "revenue_rank",
        total_of=revenue_column,
    )
    return ranked_df.withColumn("revenue_share", ratio(revenue_column, "grand_total"))
