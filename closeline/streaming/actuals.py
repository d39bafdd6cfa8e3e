"""Running actuals and budget alerts from the stream of ledger postings, deduplicated by entry ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closeline.functions.expressions import in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import total
from closeline.operators import integrity, pnl
from closeline.periods import DEFAULT_CLOSE, Close, Period
from closeline.sources import schema
from closeline.sources.books import CODE_COLUMNS, Books
from closeline.sources.stored import StoredTable
from closeline.streaming import runtime
from closeline.workspace import materialize, generate_temp_path

ACTUALS_GRAIN = ["month_start", *CODE_COLUMNS]

OVERRUNS_SCHEMA = """month_start date, account_id string, department_id string, region_id string, budget_owner string,
    actual_usd decimal(18,2), budget_usd decimal(18,2), overrun_usd decimal(18,2)"""


def running_actuals(postings: DataFrame, books: Books, output: str) -> DataStreamWriter:
    """Maintain the `running_actuals` table of totals by month, account, department and region.

    Entries with a null or unknown code are quarantined in `refused_postings` as full rows with their `broken_column`.
    """
    totals_table = StoredTable(books.spark, f"{output}/running_actuals")
    quarantine_table = StoredTable(books.spark, f"{output}/refused_postings")

    def aggregate(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*ACTUALS_GRAIN, *extra_keys).agg(
            F.expr("sum(entry_count) AS entry_count"),
            total("amount_usd").alias("amount_usd"),
            F.expr("max(last_posted_at) AS last_posted_at"),
        )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        with runtime.computed_once(aggregate(entries, "refusal")) as batch:
            if runtime.is_new_batch(quarantine_table, batch_id):
                quarantine_table.append(
                    batch.filter("refusal IS NOT NULL").select("refusal.*"),
                    progress=batch_id,
                )
            if runtime.is_new_batch(totals_table, batch_id):
                totals_table.replace(
                    aggregate(
                        union_by_name(
                            [*totals_table.so_far(), batch.filter("refusal IS NULL")]
                        )
                    ),
                    progress=batch_id,
                )
        runtime.compact(quarantine_table)

    # Only invalid entries carry their full row through the shuffle.
    validated = integrity.with_broken_column(
        postings, CODE_COLUMNS, books, required=True
    ).selectExpr(
        "entry_id",
        *ACTUALS_GRAIN,
        "1L AS entry_count",
        "amount_usd",
        "posted_at AS last_posted_at",
        "IF(broken_column IS NULL, NULL, struct(*)) AS refusal",
    )
    return runtime.deduplicate_postings(validated).writeStream.foreachBatch(
        process_batch
    )


def budget_overruns(
    postings: DataFrame, books: Books, period: Period, output: str
) -> DataStreamWriter:
    """Maintain the `budget_overruns` table of costs in `period` that exceed budget, with their budget owners.

    The table is replaced after every batch, so an alert clears when credits offset the overrun. It has at most
    one row per month and combination of known codes. The budget is read once, when the stream starts.
    """
    alerts_table = StoredTable(books.spark, f"{output}/budget_overruns")
    budget_plan = books.plan.filter(
        f"{period.covers()} AND {in_list('scenario', books.chart.budget_scenario)}"
    )
    budget = materialize(
        pnl.cells(books, budget_plan, "month_start").selectExpr(
            *ACTUALS_GRAIN, "amount_usd AS budgeted"
        )
    )
    costs = books.coded(postings.filter(period.covers())).filter(
        f"NOT {pnl.IS_REVENUE}"
    )
    spending = (
        runtime.deduplicate_postings(
            costs.select("entry_id", *ACTUALS_GRAIN, "budget_owner", "amount_usd")
        )
        .groupBy(*ACTUALS_GRAIN, "budget_owner")
        .agg(total("amount_usd").alias("actual_usd"))
    )

    def process_batch(actuals: DataFrame, batch_id: int) -> None:
        variances = actuals.join(budget, ACTUALS_GRAIN, "left").selectExpr(
            "*",
            "coalesce(budgeted, 0) AS budget_usd",
            "actual_usd - budget_usd AS overrun_usd",
        )
        alerts_table.replace(
            conform_to_schema(variances.filter("overrun_usd > 0"), OVERRUNS_SCHEMA),
            progress=batch_id,
        )

    return spending.writeStream.outputMode("complete").foreachBatch(process_batch)


def replay_running_actuals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = runtime.REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored ledger through `running_actuals` and return the totals."""
    output = output or generate_temp_path(spark, "running-actuals")
    postings = runtime.replay_table(spark, source, schema.LEDGER, output, batches)
    writer = running_actuals(postings, Books.open(spark, source), output)
    runtime.run_available_now(
        spark,
        writer,
        output,
        runtime.estimate_state_partitions(spark, source, schema.LEDGER),
    )
    return StoredTable(spark, f"{output}/running_actuals").read()


def replay_budget_overruns(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
    batches: int = runtime.REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored ledger through `budget_overruns` for the plan year and return the open alerts."""
    output = output or generate_temp_path(spark, "budget-overruns")
    postings = runtime.replay_table(spark, source, schema.LEDGER, output, batches)
    writer = budget_overruns(
        postings, Books.open(spark, source), close.plan_year, output
    )
    runtime.run_available_now(
        spark,
        writer,
        output,
        runtime.estimate_state_partitions(spark, source, schema.LEDGER),
    )
    return StoredTable(spark, f"{output}/budget_overruns").read()
