"""Approximate distinct counts using HyperLogLog sketches, which merge map-side instead of shuffling every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal
from closeline.functions.frames import union_by_name
from closeline.operators import pnl
from closeline.operators.audit import aggregate_per_column
from closeline.periods import Period, add_months
from closeline.sources.books import Books
from closeline.sources.schema import FACTS, Table

# Sketches have 2 ** 15 registers: at most 32 KB each, with a standard error of 0.6%.
HLL_PRECISION = 15


def estimate_column_cardinality(
    books: Books, tables: Sequence[Table] = FACTS
) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column, scanning each table once."""

    def build_sketches(table: Table) -> DataFrame:
        hashed = books.table(table).selectExpr(*map(_hash_sql, table.columns))
        return aggregate_per_column(
            hashed,
            table,
            lambda column: f"count({column}) AS filled_rows, {_hll_sketch_sql(column)} AS sketch",
        )

    return union_by_name(map(build_sketches, tables)).selectExpr(
        "table_name",
        "column_name",
        "filled_rows",
        "least(hll_sketch_estimate(sketch), filled_rows) AS distinct_estimate",
    )


def estimate_trailing_customers(
    books: Books, period: Period, months: int = 12
) -> DataFrame:
    """Estimate distinct customers with revenue in the trailing `months` of each month, per region and for 'ALL'.

    One sketch is built from the ledger per month and region, then merged into each overlapping window.
    """
    lookback_period = Period(add_months(period.first, 1 - months), period.last)
    monthly_sketches = (
        books.ledger.filter(
            f"{lookback_period.covers()} AND customer_id IS NOT NULL AND amount_usd > 0"
        )
        .join(books.accounts.filter(pnl.IS_REVENUE), "account_id", "left_semi")
        .join(books.regions, "region_id", "left_semi")
        .selectExpr("month_start", "region_id", _hash_sql("customer_id"))
        .groupBy("month_start", "region_id")
        .agg(
            F.expr("count(*) AS postings"),
            F.expr(f"{_hll_sketch_sql('customer_id')} AS sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "later", F.expr(f"explode(sequence(0, {months - 1}))")
        )
        .withColumn("month_start", F.expr("add_months(month_start, later)"))
        .filter(period.covers())
        .withColumn(
            "region_id", F.expr(f"explode(array(region_id, {literal(chart.ALL)}))")
        )
        .groupBy("month_start", "region_id")
        .agg(
            F.expr("sum(postings) AS posting_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers_estimate"),
        )
    )


def _hash_sql(column: str) -> str:
    # Hash values first because HLL sketches support few input types and ignore empty strings. A separate
    # projection keeps the hashing in whole-stage codegen, which the sketch aggregate does not support.
    return f"IF({column} IS NULL, NULL, xxhash64({column})) AS {column}"


def _hll_sketch_sql(hashed_column: str) -> str:
    return f"hll_sketch_agg({hashed_column}, {HLL_PRECISION})"
