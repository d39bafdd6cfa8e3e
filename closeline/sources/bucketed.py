"""Bucketed customer dimension and fact tables for shuffle-free joins and aggregations by customer.

Bucketing by customer alone would put a skewed customer, or all null customer IDs, into one file and one task.
The tables are therefore bucketed and sorted by customer and a salt column, `lane`. Non-skewed customers use
salt 0. A skewed customer gets salts in proportion to its row count, and its dimension row is replicated for each.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.expressions import literal
from closeline.functions.frames import create_literal_df, union_by_name
from closeline.functions.joins import estimate_size_bytes
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import Table
from closeline.sources.stored import StoredTable
from closeline.workspace import run_concurrently, materialize

BUCKET_KEY = ["customer_id", "lane"]
CUSTOMER_FACTS = tuple(
    table for table in schema.FACTS if "customer_id" in table.columns
)

BUCKET_BYTES = 512 << 20

# Salted keys can hash to the same bucket; several salts per bucket even out the collisions.
SALTS_PER_BUCKET = 8


@dataclass(frozen=True)
class BucketedBooks:
    """Bucketed `tables`, each with its declared columns and the `lane` salt. Join and group them by `BUCKET_KEY`."""

    tables: Mapping[Table, DataFrame]

    @classmethod
    def write(
        cls, books: Books, base_dir: str, num_buckets: int | None = None
    ) -> BucketedBooks:
        """Shuffle the books once into new tables under `base_dir`, visible to `open` only when all are written.

        By default, `num_buckets` targets `BUCKET_BYTES` per bucket for the largest fact table, with at least one per core.
        """
        spark, version_id = books.spark, uuid.uuid4().hex
        num_buckets = num_buckets or _compute_bucket_count(books)
        # Safe to broadcast: each fact table has at most num_buckets * SALTS_PER_BUCKET skewed customers.
        skewed_customers_df = F.broadcast(
            materialize(_find_skewed_customers(books, num_buckets * SALTS_PER_BUCKET))
        )

        def write_table(table: Table) -> tuple:
            name = f"{table.name}_{version_id}"
            location = f"{base_dir}/{table.name}/{version_id}"
            # Hash the input partition ID too, so rows are spread out even if the table key is also skewed.
            salt_expr = f"int(pmod(xxhash64({', '.join(table.key)}, spark_partition_id()), lanes))"
            salted_df = (
                books.table(table)
                .join(skewed_customers_df, F.expr("customer_id <=> split_id"), "left")
                .fillna(1, "lanes")
                .selectExpr(
                    *table.columns,
                    f"{salt_expr if table in CUSTOMER_FACTS else 'explode(sequence(0, lanes - 1))'} AS lane",
                )
            )
            # Partitions and buckets use the same hash, so each bucket becomes one sorted file.
            writer = (
                salted_df.repartition(num_buckets, *BUCKET_KEY)
                .write.bucketBy(num_buckets, *BUCKET_KEY)
                .sortBy(*BUCKET_KEY)
            )
            writer.saveAsTable(name, format="parquet", path=location)
            return table.name, name, location, num_buckets

        layout_rows = run_concurrently(
            spark, write_table, [schema.CUSTOMERS, *CUSTOMER_FACTS]
        )
        _get_layout_table(spark, base_dir).replace(
            create_literal_df(
                spark, layout_rows, "source string, name string, path string, n int"
            )
        )
        return cls.open(spark, base_dir)

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str) -> BucketedBooks:
        """Open the latest tables under `base_dir`, registering them in the session catalog if needed."""
        tables_by_name = {table.name: table for table in schema.TABLES}
        bucketed_dfs = {}
        for source_name, name, location, num_buckets in (
            _get_layout_table(spark, base_dir).read().collect()
        ):
            key_sql = ", ".join(BUCKET_KEY)
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({tables_by_name[source_name].ddl}, lane int) USING parquet
                CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS LOCATION {literal(location)}"""
            )
            bucketed_dfs[tables_by_name[source_name]] = spark.table(name)
        return cls(bucketed_dfs)

    def with_customers(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join customer `columns` to a bucketed fact table, or its aggregate by `BUCKET_KEY`, without a shuffle."""
        return df.join(
            self.tables[schema.CUSTOMERS].select(*BUCKET_KEY, *columns), BUCKET_KEY, how
        )

    def in_place_of(self, books: Books) -> Books:
        """Return `books` backed by these tables, without the salt or replicated rows, so any report can read them."""
        overrides = {
            **self.tables,
            schema.CUSTOMERS: self.tables[schema.CUSTOMERS].filter("lane = 0"),
        }
        return books.with_tables(
            {table: df.drop("lane") for table, df in overrides.items()}
        )


def _get_layout_table(spark: SparkSession, base_dir: str) -> StoredTable:
    return StoredTable(spark, f"{base_dir}/layout")


def _compute_bucket_count(books: Books) -> int:
    required_buckets = math.ceil(
        max(estimate_size_bytes(books.table(table)) for table in CUSTOMER_FACTS)
        / BUCKET_BYTES
    )
    max_buckets = int(books.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(required_buckets, books.spark.sparkContext.defaultParallelism), max_buckets
    )


def _find_skewed_customers(books: Books, total_salts: int) -> DataFrame:
    """Return salt counts (`lanes`) for customer IDs, including null, with over `1 / total_salts` of any fact table's rows."""

    def compute_salt_counts(table: Table) -> DataFrame:
        df = books.table(table)
        row_fraction = F.count("*") / max(df.count(), 1)
        return df.groupBy(F.col("customer_id").alias("split_id")).agg(
            F.ceil(row_fraction * total_salts).alias("lanes")
        )

    return (
        union_by_name(map(compute_salt_counts, CUSTOMER_FACTS))
        .filter("lanes > 1")
        .groupBy("split_id")
        .agg(F.expr("int(max(lanes)) AS lanes"))
    )
