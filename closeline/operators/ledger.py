"""Audit checks on individual ledger entries. Redelivered entries are deduplicated so each counts once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.expressions import literal
from closeline.functions.frames import conform_to_schema
from closeline.functions.hierarchy import find_roots
from closeline.functions.joins import lookup_join
from closeline.functions.money import total
from closeline.functions.ordering import with_running_total
from closeline.periods import Period
from closeline.sources.books import Books
from closeline.workspace import materialize

# The cutoff for a month's first close is the start of this day of the following month.
FIRST_CLOSE_DAY = 6

# Audit sampling groups entries into blocks of 2 ** BLOCK_BITS consecutive entry ids.
BLOCK_BITS = 12

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

CHAINS_SCHEMA = """entry_id bigint, root_entry_id bigint, depth int, chain_status string, chain_entries bigint,
    net_amount_usd decimal(18,2)"""

SAMPLE_SCHEMA = """entry_id bigint, month_start date, account_id string, amount_usd decimal(18,2),
    running_total_usd decimal(18,2), hits int"""


def deduplicate_entries(ledger_df: DataFrame, *columns: str) -> DataFrame:
    """Select `entry_id` and `columns` once per entry. Rows sharing an id are exact duplicates, so `distinct` is enough."""
    return ledger_df.selectExpr("entry_id", *columns).distinct()


def compute_post_close_adjustments(
    books: Books, close_day: int = FIRST_CLOSE_DAY
) -> DataFrame:
    """Compute each month's P&L line totals as of the first close, and the adjustments from late postings."""
    days_late_expr = f"datediff(CAST(posted_at AS date), add_months(month_start, 1)) - {close_day - 1} AS days_late"
    is_late = "days_late >= 0"
    return (
        deduplicate_entries(
            books.coded(books.ledger),
            "month_start",
            "pnl_line",
            "amount_usd",
            days_late_expr,
        )
        .groupBy("month_start", "pnl_line")
        .agg(
            total("amount_usd", f"NOT {is_late}").alias("first_close_usd"),
            total("amount_usd", is_late).alias("late_usd"),
            total("amount_usd").alias("final_usd"),
            F.expr(f"count_if({is_late}) AS late_entries"),
            F.expr(f"max(days_late) FILTER (WHERE {is_late}) AS max_days_late"),
        )
    )


def find_duplicate_bills(books: Books) -> DataFrame:
    """Find vendor entries that duplicate an earlier entry's account, amount and memo under a new id.

    Memos are compared in full, ignoring ASCII case and extra spaces. Each suspected duplicate is matched
    only to the bill's first posting, so a bill entered n times yields n - 1 rows.

    Memos can be long, so each is read and normalized once and only its SHA-256 digest is passed downstream.
    """
    lowercase_memo_expr = (
        f"translate(trim(memo), '{UPPER_CASE}', '{UPPER_CASE.lower()}')"
    )
    bill_key = ["account_id", "amount_usd", "memo"]
    postings_df = materialize(
        books.ledger.filter("entry_type = 'Vendor' AND trim(memo) <> ''")
        .dropna(subset=bill_key)
        .withColumn(
            "memo",
            F.expr(
                f"unhex(sha2(regexp_replace({lowercase_memo_expr}, '  +', ' '), 256))"
            ),
        )
        .select(*bill_key, "entry_id", "month_start", "posted_at")
    )
    duplicate_keys_df = (
        postings_df.groupBy(*bill_key)
        .agg(
            F.expr("min(struct(posted_at, entry_id)) AS original"),
            F.expr("min(entry_id) < max(entry_id) AS twice"),
        )
        .filter("twice")
    )
    return deduplicate_entries(
        lookup_join(postings_df, materialize(duplicate_keys_df), bill_key).filter(
            "entry_id <> original.entry_id"
        ),
        "original.entry_id AS original_entry_id",
        "month_start",
        "account_id",
        "amount_usd",
        "datediff(CAST(posted_at AS date), CAST(original.posted_at AS date)) AS days_after",
    )


def resolve_correction_chains(books: Books) -> DataFrame:
    """Trace each correction to its root entry and compute the chain's net amount.

    A chain is 'resolved' if its root is a regular entry, 'broken' if its root corrects a missing
    entry, and 'circular' if it contains a cycle. Only corrections and the entries they reference
    are traversed; the rest of the ledger is scanned but filtered out.
    """
    columns = ("corrects_entry_id", "amount_usd")
    corrections_df = materialize(
        deduplicate_entries(
            books.ledger.filter("corrects_entry_id IS NOT NULL"), *columns
        )
    )
    referenced_ids_df = corrections_df.selectExpr(
        "corrects_entry_id AS entry_id"
    ).distinct()
    originals_df = lookup_join(
        books.ledger.filter("corrects_entry_id IS NULL"),
        referenced_ids_df,
        "entry_id",
        "left_semi",
    )
    nodes_df = corrections_df.unionByName(
        materialize(deduplicate_entries(originals_df, *columns))
    )

    traced_df = materialize(
        find_roots(nodes_df, "entry_id", "corrects_entry_id").join(nodes_df, "entry_id")
    )
    chains_df = (
        traced_df.filter("NOT circular")
        .groupBy("root")
        .agg(
            F.expr(
                "IF(bool_or(corrects_entry_id IS NULL), 'resolved', 'broken') AS chain_status"
            ),
            F.expr("count(*) AS chain_entries"),
            total("amount_usd").alias("net_amount_usd"),
        )
        .selectExpr("*", "root AS root_entry_id")
    )
    enriched_df = lookup_join(
        traced_df.filter("corrects_entry_id IS NOT NULL"), chains_df, "root", "left"
    )
    return conform_to_schema(
        enriched_df.fillna("circular", "chain_status"), CHAINS_SCHEMA
    )


def draw_monetary_unit_sample(
    books: Books, period: Period, points: int = 200
) -> DataFrame:
    """Draw a deterministic audit sample with selection probability proportional to absolute amount.

    Absolute amounts are accumulated in id order and the total is split into `points` equal intervals. The
    entry covering each interval's midpoint is selected. Blocks of ids are summed first, so only blocks
    containing a sampling point (at most `points` of them) are sorted at entry level.
    """
    population_df = books.ledger.filter(
        f"{period.covers()} AND amount_usd <> 0"
    ).selectExpr(
        "*", f"shiftright(entry_id, {BLOCK_BITS}) AS block", "abs(amount_usd) AS size"
    )

    def cumulative_points_sql(offset_expr: str) -> str:
        return f"(({offset_expr}) * {2 * points} + grand_total) div (grand_total * 2)"

    hits_expr = f"{cumulative_points_sql('running_total')} - {cumulative_points_sql('running_total - size')}"
    block_totals_df = (
        deduplicate_entries(population_df, "block", "size")
        .groupBy("block")
        .agg(total("size").alias("size"))
    )
    sampled_blocks_df = (
        with_running_total(block_totals_df, ["block"], "size")
        .filter(f"{hits_expr} > 0")
        .selectExpr("block", "running_total - size AS before_block", "grand_total")
    )
    candidates_df = population_df.join(F.broadcast(sampled_blocks_df), "block")
    block_window = Window.partitionBy("block").orderBy("entry_id")
    sample_df = (
        deduplicate_entries(
            candidates_df,
            "month_start",
            "account_id",
            "amount_usd",
            "size",
            *sampled_blocks_df.columns,
        )
        .withColumn(
            "running_total", F.col("before_block") + F.sum("size").over(block_window)
        )
        .selectExpr("*", "running_total AS running_total_usd", f"{hits_expr} AS hits")
        .filter("hits > 0")
    )
    return conform_to_schema(sample_df, SAMPLE_SCHEMA)


def find_amount_outliers(
    books: Books, since: date, z_threshold: float = 3.0, min_peers: int = 30
) -> DataFrame:
    """Find entries from `since` onward whose amount is an outlier for their account, department and entry type.

    Z-scores use the log of the absolute amount, with a baseline computed from earlier months only.
    Groups with fewer than `min_peers` baseline entries or with zero variance are skipped.
    """
    group_columns = ["account_id", "department_id", "entry_type"]
    log_amount_expr = "ln(abs(double(amount_usd)))"
    eligible_df = books.ledger.filter("amount_usd <> 0").dropna(subset=group_columns)
    is_recent = f"month_start >= {literal(since)}"
    baseline_df = (
        deduplicate_entries(
            eligible_df.filter(f"NOT {is_recent}"),
            *group_columns,
            f"{log_amount_expr} AS size",
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS peer_entries"),
            F.expr("avg(size) AS usual_size"),
            F.expr("stddev_samp(size) AS spread"),
            F.expr("min(size) < max(size) AS varies"),
        )
        .filter(f"peer_entries >= {min_peers} AND varies")
    )
    outliers_df = (
        lookup_join(
            eligible_df.filter(is_recent), materialize(baseline_df), group_columns
        )
        .selectExpr("*", f"({log_amount_expr} - usual_size) / spread AS z_score")
        .filter(f"abs(z_score) > {literal(z_threshold)}")
    )
    return deduplicate_entries(
        outliers_df,
        "month_start",
        *group_columns,
        "amount_usd",
        "peer_entries",
        "z_score",
    )
