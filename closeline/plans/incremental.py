"""Stored tables that are updated incrementally instead of being fully rebuilt.

Each `merge_...` function applies one load and is idempotent. Each job splits a source table
into loads and applies those that are new, or whose content has changed, since the last commit.
"""

from collections.abc import Iterator
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import union_by_name
from closeline.functions.money import MONEY_TYPE, total
from closeline.functions.ordering import with_neighbors
from closeline.operators.receivables import current_invoices
from closeline.operators.subscriptions import CUSTOMER_MONTH_KEYS
from closeline.periods import DEFAULT_CLOSE, add_months
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.sources.stored import StoredTable
from closeline.workspace import materialize, generate_temp_path

# All rows that arrived before this month are ingested as a single initial load.
FIRST_MONTHLY_LOAD = add_months(DEFAULT_CLOSE.month, -1)

# The invoice table is compacted to drop superseded rows once it consists of more writes than this.
MERGES_PER_COMPACTION = 12

VERSION_COLUMNS = (
    *CUSTOMER_MONTH_KEYS,
    "loaded_at",
    "ending_mrr_usd",
    "recognized_revenue_usd",
)


def upsert_invoices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each invoice's latest snapshot into `current_invoices` and return the table.

    Each as-of date is one batch. Read the stored table with `read_invoices`.
    """
    table = StoredTable(
        spark, f"{output or generate_temp_path(spark, 'invoices')}/current_invoices"
    )
    invoices = Books.open(spark, source).invoices
    for as_of, progress in _iter_pending_loads(table, invoices, "as_of_date"):
        merge_invoice_delivery(
            table, invoices.filter(in_list("as_of_date", as_of)), progress
        )
    return read_invoices(table)


def merge_invoice_delivery(
    table: StoredTable, batch: DataFrame, progress: Any = None
) -> None:
    """Insert new invoices and update those with a later snapshot in the batch, leaving others unchanged.

    Changes are detected by invoice ID and as-of date alone, and only changes are written. Superseded
    rows are excluded from `read_invoices` immediately and physically removed at the next compaction.
    """
    updates = _get_latest_snapshots(batch)
    for existing in table.so_far():
        existing_keys = existing.selectExpr(
            "invoice_id AS known_id", "as_of_date AS known_as_of"
        )
        updates = updates.join(
            existing_keys,
            F.expr("invoice_id = known_id AND as_of_date <= known_as_of"),
            "left_anti",
        )
    table.append(updates, progress)
    if len(table.locations()) > MERGES_PER_COMPACTION:
        table.replace(read_invoices(table), progress)


def read_invoices(table: StoredTable) -> DataFrame:
    """Read the table written by `merge_invoice_delivery`, deduplicated to the latest row per invoice."""
    return _get_latest_snapshots(table.read())


def track_restatements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_monthly_load: date = FIRST_MONTHLY_LOAD,
) -> DataFrame:
    """Update and return `mrr_history`: every version of each customer month and when it was superseded (SCD Type 2).

    Rows without a customer cannot be versioned and are quarantined with all their columns in `mrr_without_customer`.
    """
    output = output or generate_temp_path(spark, "restatements")
    history = StoredTable(spark, f"{output}/mrr_history", partition_by="month_start")
    quarantine = StoredTable(
        spark, f"{output}/mrr_without_customer", partition_by="load"
    )
    subscriptions = Books.open(spark, source).subscriptions
    load_month_expr = _build_load_month_expr("loaded_at", first_monthly_load)
    pending_loads = list(_iter_pending_loads(history, subscriptions, load_month_expr))
    # Write the quarantine table first: once a load is committed to the history, it is no longer pending.
    if pending_loads:
        labeled = subscriptions.selectExpr(
            "*",
            f"coalesce(string({load_month_expr}), {literal(_format_load_label(None))}) AS load",
        )
        labels = [_format_load_label(month) for month, _ in pending_loads]
        quarantine.replace_partitions(
            labeled.filter(f"customer_id IS NULL AND {in_list('load', *labels)}"),
            also=labels,
        )
    for month, progress in pending_loads:
        load = subscriptions.filter(
            _build_load_predicate(month, "loaded_at", first_monthly_load)
        )
        merge_subscription_load(
            history, load.filter("customer_id IS NOT NULL"), progress
        )
    return history.read()


def merge_subscription_load(
    history: StoredTable, load: DataFrame, progress: Any = None
) -> None:
    """Merge a load into the history and renumber the versions, overwriting only the affected month partitions."""
    versions = union_by_name([*history.so_far(touched_by=load), load]).select(
        *VERSION_COLUMNS
    )
    numbered_versions = with_neighbors(
        versions, CUSTOMER_MONTH_KEYS, "loaded_at"
    ).selectExpr(
        *CUSTOMER_MONTH_KEYS,
        "loaded_at",
        "number AS version_no",
        "after.loaded_at AS superseded_at",
        "ending_mrr_usd",
        "recognized_revenue_usd",
        f"CAST(recognized_revenue_usd - before.recognized_revenue_usd AS {MONEY_TYPE}) AS revenue_change_usd",
    )
    history.replace_partitions(numbered_versions, progress)


def refresh_actuals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_monthly_load: date = FIRST_MONTHLY_LOAD,
) -> DataFrame:
    """Update `monthly_actuals` from new and late-arriving postings, and return totals per month and P&L line.

    A refresh whose amounts, months or P&L lines have changed is reprocessed. Raises `ValueError` if a
    refresh has lost rows, e.g. because the source was truncated or `first_monthly_load` changed.
    """
    table = StoredTable(
        spark,
        f"{output or generate_temp_path(spark, 'actuals')}/monthly_actuals",
        partition_by="month_start",
    )
    books = Books.open(spark, source)
    load_month_expr = _build_load_month_expr("posted_at", first_monthly_load)
    checksum_input = books.coded(books.ledger).select(
        "posted_at", "month_start", "pnl_line", "amount_usd"
    )
    for month, progress in _iter_pending_loads(
        table, checksum_input, load_month_expr, check_complete=True
    ):
        postings = books.ledger.filter(
            _build_load_predicate(month, "posted_at", first_monthly_load)
        )
        merge_postings(table, books, postings, month, progress)
    return read_actuals(table)


def merge_postings(
    table: StoredTable,
    books: Books,
    postings: DataFrame,
    refresh_month: date | None,
    progress: Any = None,
) -> None:
    """Write one refresh's totals per month and P&L line. A `refresh_month` of None is the initial load.

    Totals are stored separately for each refresh, so a rerun replaces them instead of double counting.
    Rows are not deduplicated. Only the month partitions that the refresh has, or had, postings for are overwritten.
    """
    subtotals = postings.groupBy("month_start", *CODE_COLUMNS).agg(
        total("amount_usd").alias("amount"), F.expr("count(*) AS size")
    )
    refresh_totals = materialize(
        books.coded(subtotals)
        .groupBy("month_start", "pnl_line")
        .agg(total("amount").alias("amount_usd"), F.expr("sum(size) AS row_count"))
        .withColumn("refresh_month", F.lit(refresh_month).cast("date"))
    )
    is_current_refresh = f"refresh_month <=> {literal(refresh_month)}"
    affected_months = (
        union_by_name(
            [refresh_totals, *(df.filter(is_current_refresh) for df in table.so_far())]
        )
        .select("month_start")
        .distinct()
    )
    other_refreshes = [
        df.filter(f"NOT ({is_current_refresh})")
        for df in table.so_far(touched_by=affected_months)
    ]
    table.replace_partitions(
        union_by_name([refresh_totals, *other_refreshes]),
        progress,
        also=[month for (month,) in affected_months.collect()],
    )


def read_actuals(table: StoredTable) -> DataFrame:
    """Aggregate the table written by `merge_postings` by month and P&L line, with the refresh count and latest refresh."""
    return (
        table.read()
        .groupBy("month_start", "pnl_line")
        .agg(
            total("amount_usd").alias("amount_usd"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("int(count(refresh_month)) AS refresh_count"),
            F.expr("max(refresh_month) AS last_refresh_month"),
        )
    )


def _get_latest_snapshots(invoices: DataFrame) -> DataFrame:
    return current_invoices(invoices, *invoices.drop("invoice_id").columns)


def _iter_pending_loads(
    table: StoredTable,
    rows: DataFrame,
    load_date_expr: str,
    check_complete: bool = False,
) -> Iterator[tuple[date | None, dict]]:
    """Yield each new or changed load, oldest first, with the progress to commit for it.

    A load is keyed by date, or None for the initial load. Changes are detected by row count and an
    order-independent checksum over all of its `rows`; only these are collected to the driver, for at most
    one load per calendar date. An empty source counts as an empty initial load, so the table is still created.
    With `check_complete`, raises `ValueError` if a load has fewer rows than when it was applied.
    """
    # xxhash64 skips nulls, so without the null flags it would miss a value moving into an adjacent null column.
    row_hash = f"xxhash64({', '.join(f'{column}, isnull({column})' for column in rows.columns)})"
    load_stats = rows.groupBy(F.expr(load_date_expr)).agg(
        F.count("*"), F.expr(f"sum(CAST({row_hash} AS decimal(28,0)))")
    )
    fingerprints = {
        load_date: {"rows": row_count, "checksum": str(checksum)}
        for load_date, row_count, checksum in load_stats.collect()
    }
    fingerprints = fingerprints or {None: {"rows": 0, "checksum": "0"}}
    applied_loads = table.progress(default={})
    row_counts = {
        _format_load_label(load_date): fingerprint["rows"]
        for load_date, fingerprint in fingerprints.items()
    }
    if check_complete and (
        incomplete_loads := [
            label
            for label, previous in applied_loads.items()
            if row_counts.get(label, 0) < previous["rows"]
        ]
    ):
        raise ValueError(
            f"loads {incomplete_loads} have lost rows since {table.path} took them in; build it in a new folder"
        )
    for load_date in sorted(fingerprints, key=lambda day: day or date.min):
        if applied_loads.get(_format_load_label(load_date)) != fingerprints[load_date]:
            applied_loads = {
                **applied_loads,
                _format_load_label(load_date): fingerprints[load_date],
            }
            yield load_date, applied_loads


def _format_load_label(load_date: date | None) -> str:
    return str(load_date or "first")


def _build_load_month_expr(timestamp_col: str, first_monthly_load: date) -> str:
    date_expr = f"CAST({timestamp_col} AS date)"
    return f"IF({date_expr} >= {literal(first_monthly_load)}, trunc({date_expr}, 'month'), NULL)"


def _build_load_predicate(
    month: date | None, timestamp_col: str, first_monthly_load: date
) -> str:
    """Build the filter for one load as a plain timestamp range, which allows predicate pushdown."""
    if month is None:
        return f"{timestamp_col} < TIMESTAMP_NTZ'{first_monthly_load}'"
    start = max(month, first_monthly_load)
    end = add_months(month, 1)
    return f"{timestamp_col} >= TIMESTAMP_NTZ'{start}' AND {timestamp_col} < TIMESTAMP_NTZ'{end}'"
