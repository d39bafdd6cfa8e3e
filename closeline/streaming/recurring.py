"""The ARR bridge and the revenue tie-out, computed from streams whose rows can be restated.

A restatement retracts the previous version of a row (see `restatements`), and the stored
monthly totals are updated incrementally with each batch's delta.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closeline.chart import DEFAULT_CHART, Chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.money import MONTHS_PER_YEAR, total
from closeline.operators import reconciliation, subscriptions
from closeline.operators.subscriptions import (
    ARR_COLUMNS,
    CUSTOMER_MONTH_KEYS,
    MRR_COLUMNS,
)
from closeline.sources import schema
from closeline.sources.books import read_chart
from closeline.sources.stored import StoredTable
from closeline.streaming import restatements, runtime
from closeline.workspace import generate_temp_path

BILLING_REVENUE_COLUMN = "recognized_revenue_usd"

TIE_OUT_SCHEMA = """month_start date, subledger_usd decimal(18,2), ledger_usd decimal(18,2), difference_usd decimal(18,2),
    open_breaks bigint, status string"""


def arr_bridge(subscription_rows: DataFrame, output: str) -> DataStreamWriter:
    """Maintain the monthly `arr_bridge` table. The latest `loaded_at` per customer-month wins, in any arrival order."""
    versions = subscription_rows.filter("customer_id IS NOT NULL").withColumn(
        "posted_usd", F.lit(0)
    )
    return _stream_monthly_totals(
        restatements.build_changelog(versions, MRR_COLUMNS),
        f"{output}/arr_bridge",
        measures={
            **{
                arr: f"{mrr} * {MONTHS_PER_YEAR}"
                for mrr, arr in zip(MRR_COLUMNS, ARR_COLUMNS)
            },
            "active_customers": "int(ending_mrr_usd > 0)",
            "restated_customers": "int(restated)",
        },
        present=lambda totals: conform_to_schema(
            totals, f"{subscriptions.BRIDGE_SCHEMA}, restated_customers bigint"
        ),
    )


def revenue_tie_out(
    subscription_rows: DataFrame,
    postings: DataFrame,
    output: str,
    chart: Chart = DEFAULT_CHART,
    tolerance: Decimal = reconciliation.TOLERANCE,
) -> DataStreamWriter:
    """Maintain the `revenue_tie_out` table, which reconciles monthly subscription revenue in billing to the ledger.

    Either side may arrive first. A customer whose amounts differ is an open break until the remaining rows arrive.
    """

    def format_tie_out(totals: DataFrame) -> DataFrame:
        status = (
            f"IF(abs(difference_usd) <= {literal(tolerance)}, 'PASS', 'FAIL') AS status"
        )
        return conform_to_schema(
            totals.selectExpr(
                "*", "subledger_usd - ledger_usd AS difference_usd", status
            ),
            TIE_OUT_SCHEMA,
        )

    revenue_postings = postings.filter(
        f"customer_id IS NOT NULL AND {in_list('account_id', *chart.subscription_accounts)}"
    )
    ledger = runtime.deduplicate_postings(
        revenue_postings.selectExpr(
            "entry_id", *CUSTOMER_MONTH_KEYS, "amount_usd AS posted_usd"
        )
    )
    billing = subscription_rows.filter("customer_id IS NOT NULL").select(
        *CUSTOMER_MONTH_KEYS, "loaded_at", BILLING_REVENUE_COLUMN
    )
    return _stream_monthly_totals(
        restatements.build_changelog(
            union_by_name([ledger, billing]), [BILLING_REVENUE_COLUMN]
        ),
        f"{output}/revenue_tie_out",
        measures={
            "subledger_usd": BILLING_REVENUE_COLUMN,
            "ledger_usd": "posted_usd",
            "open_breaks": f"int(abs({BILLING_REVENUE_COLUMN} - posted_usd) > {literal(tolerance)})",
        },
        present=format_tie_out,
    )


def open_breaks(
    spark: SparkSession, output: str, tolerance: Decimal = reconciliation.TOLERANCE
) -> DataFrame:
    """Return the customer-months with open breaks, from the `revenue_tie_out` checkpoint under `output`."""
    amounts = restatements.current(
        spark, runtime.get_checkpoint_path(output), [BILLING_REVENUE_COLUMN]
    ).selectExpr(
        *CUSTOMER_MONTH_KEYS,
        f"{BILLING_REVENUE_COLUMN} AS subledger_usd",
        "posted_usd AS ledger_usd",
    )
    return amounts.filter(f"abs(subledger_usd - ledger_usd) > {literal(tolerance)}")


def replay_arr_bridge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = runtime.REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored subscriptions through `arr_bridge` and return the bridge."""
    output = output or generate_temp_path(spark, "arr-bridge")
    subscription_rows = runtime.replay_table(
        spark, source, schema.SUBSCRIPTIONS, output, batches
    )
    partitions = runtime.estimate_state_partitions(spark, source, schema.SUBSCRIPTIONS)
    runtime.run_available_now(
        spark, arr_bridge(subscription_rows, output), output, partitions
    )
    return StoredTable(spark, f"{output}/arr_bridge").read()


def replay_revenue_tie_out(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = runtime.REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored subscriptions and ledger through `revenue_tie_out` and return the tie-out."""
    output = output or generate_temp_path(spark, "revenue-tie-out")
    subscription_rows = runtime.replay_table(
        spark, source, schema.SUBSCRIPTIONS, output, batches
    )
    postings = runtime.replay_table(spark, source, schema.LEDGER, output, batches)
    partitions = runtime.estimate_state_partitions(
        spark, source, schema.SUBSCRIPTIONS, schema.LEDGER
    )
    runtime.run_available_now(
        spark,
        revenue_tie_out(subscription_rows, postings, output, read_chart(spark, source)),
        output,
        partitions,
    )
    return StoredTable(spark, f"{output}/revenue_tie_out").read()


def _stream_monthly_totals(
    changelog: DataFrame,
    path: str,
    measures: Mapping[str, str],
    present: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Maintain monthly sums of `measures` (SQL per customer-month) at `path`. `present` must preserve those columns."""
    totals_table = StoredTable(changelog.sparkSession, path)

    def sum_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy("month_start").agg(
            *[total(name).alias(name) for name in measures]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with runtime.computed_once(sum_by_month(batch)) as deltas:
            if runtime.is_new_batch(totals_table, batch_id):
                totals_table.replace(
                    present(
                        sum_by_month(union_by_name([*totals_table.so_far(), deltas]))
                    ),
                    progress=batch_id,
                )

    signed_measures = changelog.selectExpr(
        "month_start", *[f"sign * ({sql}) AS {name}" for name, sql in measures.items()]
    )
    return signed_measures.writeStream.foreachBatch(process_batch)
