"""Sessionize the posting stream to track each feed's activity per accounting month, including after the close.

Spark's session windows drop rows behind the watermark and delay emitting open sessions. Every entry must
be counted immediately here, so each micro-batch is pre-aggregated into partial sessions and merged with
the stored sessions. The watermark only determines which entries are reported as late.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closeline.functions.expressions import or_unknown
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import total
from closeline.sources import schema
from closeline.sources.stored import StoredTable
from closeline.streaming import runtime
from closeline.workspace import generate_temp_path

SESSION_GAP = timedelta(hours=24)
ALLOWED_LATENESS = timedelta(days=7)

# An accounting month closes after this many days of the following month.
DAYS_TO_CLOSE = 5

SESSION_KEY = ["entry_type", "region_id", "month_start"]

SESSIONS_SCHEMA = """entry_type string, region_id string, month_start date, first_posted_at timestamp_ntz,
    last_posted_at timestamp_ntz, entry_count bigint, amount_usd decimal(18,2), after_close boolean"""


def posting_sessions(
    postings: DataFrame,
    output: str,
    session_gap: timedelta = SESSION_GAP,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Maintain the `posting_sessions` table: sessions per entry type, region and accounting month, with control totals.

    A session ends after at least `session_gap` of inactivity. Sessions that start after their month has
    closed are flagged. Each entry is counted once, however late, and may extend a session or merge two.

    The watermark is the latest posting time in previous batches minus `allowed_lateness`. Entries that arrive
    behind it are also written to `late_postings`, since they change sessions that consumers considered final.
    """
    spark = postings.sparkSession
    sessions_table = StoredTable(spark, f"{output}/posting_sessions")
    late_table = StoredTable(spark, f"{output}/late_postings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_dfs = sessions_table.so_far()
        watermark = _get_latest_posting_time(stored_dfs) - F.lit(allowed_lateness)
        # Shuffle the full row only for late entries.
        late_record = F.when(
            F.col("posted_at") < watermark, F.struct("*", watermark.alias("watermark"))
        )
        with runtime.computed_once(
            _preaggregate_by_time_slot(
                batch_df.withColumn("report", late_record), session_gap, "report"
            )
        ) as partial_df:
            # Write late entries first so that a retried batch does not use a watermark it advanced itself.
            if runtime.is_new_batch(late_table, batch_id):
                late_table.append(
                    partial_df.filter("report IS NOT NULL").select("report.*"),
                    progress=batch_id,
                )
            if runtime.is_new_batch(sessions_table, batch_id):
                sessions_table.replace(
                    _merge_sessions(
                        union_by_name([*stored_dfs, partial_df.drop("report")]),
                        session_gap,
                    ),
                    progress=batch_id,
                )
        runtime.compact(late_table)

    return runtime.deduplicate_postings(
        _select_session_columns(postings)
    ).writeStream.foreachBatch(process_batch)


def sessionize_ledger(
    ledger: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the same sessions as `posting_sessions` from a static ledger."""
    return _merge_sessions(
        _preaggregate_by_time_slot(
            _select_session_columns(ledger).distinct(), session_gap
        ),
        session_gap,
    )


def replay_posting_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = runtime.REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored ledger through `posting_sessions` and return the sessions."""
    output = output or generate_temp_path(spark, "posting-sessions")
    writer = posting_sessions(
        runtime.replay_table(spark, source, schema.LEDGER, output, batches), output
    )
    runtime.run_available_now(
        spark,
        writer,
        output,
        runtime.estimate_state_partitions(spark, source, schema.LEDGER),
    )
    return StoredTable(spark, f"{output}/posting_sessions").read()


def _select_session_columns(postings: DataFrame) -> DataFrame:
    feed_key_exprs = map(or_unknown, ("entry_type", "region_id"))
    return postings.selectExpr(
        "entry_id", *feed_key_exprs, "month_start", "posted_at", "amount_usd"
    )


def _get_latest_posting_time(stored_dfs: list[DataFrame]) -> Column:
    latest = (
        stored_dfs[0].selectExpr("string(max(last_posted_at))").first()[0]
        if stored_dfs
        else None
    )
    return F.lit(latest).cast(schema.TIMESTAMP)


def _preaggregate_by_time_slot(
    entries: DataFrame, session_gap: timedelta, *extra_keys: str
) -> DataFrame:
    """Aggregate entries into time slots of length `session_gap` to reduce shuffle volume for high-volume feeds.

    A slot is too short to contain a full gap, so it cannot span two sessions.
    """
    elapsed = F.col("posted_at") - F.lit(datetime.min.isoformat()).cast(
        schema.TIMESTAMP
    )
    session_columns = {
        "first_posted_at": F.col("posted_at"),
        "last_posted_at": F.col("posted_at"),
        "entry_count": F.lit(1),
    }
    slot = F.call_function("div", elapsed, F.lit(session_gap)).alias("slot")
    return _aggregate_runs(entries.withColumns(session_columns), slot, *extra_keys)


def _merge_sessions(partial_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge partial and stored sessions that overlap or are less than `session_gap` apart."""
    window = Window.partitionBy(*SESSION_KEY).orderBy("first_posted_at")
    max_previous_end = F.max("last_posted_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_df.withColumn(
        "opens", F.col("first_posted_at") - max_previous_end >= F.lit(session_gap)
    )
    sessions_df = _aggregate_runs(
        flagged_df.withColumn("session", F.count_if("opens").over(window)), "session"
    )
    after_close = f"date(first_posted_at) >= add_months(month_start, 1) + {DAYS_TO_CLOSE} AS after_close"
    return conform_to_schema(sessions_df.selectExpr("*", after_close), SESSIONS_SCHEMA)


def _aggregate_runs(partial_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    return partial_df.groupBy(*SESSION_KEY, *extra_keys).agg(
        F.min("first_posted_at").alias("first_posted_at"),
        F.max("last_posted_at").alias("last_posted_at"),
        F.sum("entry_count").alias("entry_count"),
        total("amount_usd").alias("amount_usd"),
    )
