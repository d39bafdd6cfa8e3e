import pytest
from pyspark.sql import functions as F

from closeline import Books, crosscheck
from closeline.operators import customers
from closeline.plans.customer_layout import (
    bucket_by_customer,
    summarize_customer_accounts,
)
from closeline.sources import schema
from closeline.sources.bucketed import CUSTOMER_FACTS, BUCKET_KEY, BucketedBooks
from closeline.sources.stored import StoredTable
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_values,
)
from tests.sample_books import write_books

NUM_BUCKETS = 8


@pytest.fixture(scope="module")
def laid_out(shuffling_spark, tmp_path_factory) -> tuple[str, Books, BucketedBooks]:
    """Build and bucket skewed books: half of the ledger rows belong to C1 and a quarter have a null customer ID."""
    tables = generate_edge_case_rows(seed=6)
    tables["ledger"] += [
        {"entry_id": 10**9 + n, "customer_id": "C1" if n % 3 else None}
        for n in range(12_000)
    ]
    source_dir = write_books(tmp_path_factory.mktemp("books"), **tables)
    books = Books.open(shuffling_spark, source_dir)
    return (
        source_dir,
        books,
        BucketedBooks.write(books, f"{source_dir}/by customer", NUM_BUCKETS),
    )


def test_bucketing_preserves_rows_and_report_results(laid_out):
    source_dir, books, bucketed = laid_out
    bucketed_view = bucketed.in_place_of(books)
    for table in (schema.CUSTOMERS, *CUSTOMER_FACTS):
        assert bucketed_view.table(table).dtypes == books.table(table).dtypes
        assert_same_rows(
            bucketed_view.table(table).collect(), books.table(table).collect()
        )
    expected = (
        connect_duckdb(source_dir)
        .sql(crosscheck.load_query("customer_revenue_monthly"))
        .fetchall()
    )
    assert_same_rows(
        customers.compute_monthly_revenue(bucketed_view).collect(), expected
    )


def test_facts_join_customers_without_shuffle(laid_out):
    _, books, bucketed = laid_out
    joined_df = bucketed.with_customers(
        bucketed.tables[schema.LEDGER], "segment", how="left"
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)
    expected_df = books.ledger.join(books.customers, "customer_id", "left").select(
        "entry_id", "segment"
    )
    assert_same_rows(
        joined_df.select(expected_df.columns).collect(), expected_df.collect()
    )

    plan = get_physical_plan(summarize_customer_accounts(bucketed, books.chart))
    assert (
        plan.count("SortMergeJoin") == 4
        and "Exchange" not in plan[plan.index("SortMergeJoin") :]
    )


def test_hot_key_and_null_keys_are_spread_across_buckets(laid_out):
    ledger_df = (
        laid_out[2]
        .tables[schema.LEDGER]
        .select(*BUCKET_KEY, F.input_file_name().alias("file"))
    )
    bucket_sizes = collect_values(ledger_df.groupBy("file").count(), "count")
    assert (
        len(bucket_sizes) == NUM_BUCKETS
        and max(bucket_sizes) < 2 * sum(bucket_sizes) / NUM_BUCKETS
    )
    for skewed_key_filter in ("customer_id = 'C1'", "customer_id IS NULL"):
        assert (
            ledger_df.filter(skewed_key_filter).select("file").distinct().count()
            > NUM_BUCKETS / 2
        )


def test_opens_last_committed_run_when_tables_are_missing_from_catalog(
    spark, source, tmp_path, stop_at_commit
):
    def run_bucketing(amount: int):
        return bucket_by_customer(
            spark, source(ledger=[{"amount_usd": amount}]), str(tmp_path), buckets=2
        )

    run_bucketing(1)
    assert collect_values(run_bucketing(2), "fact_rows", "ledger_revenue_usd") == [
        (1, 2)
    ]
    stop_at_commit("layout")
    with pytest.raises(InterruptedError):
        run_bucketing(3)
    for name in collect_values(StoredTable(spark, f"{tmp_path}/layout").read(), "name"):
        spark.sql(f"DROP TABLE {name}")
    assert collect_values(
        BucketedBooks.open(spark, str(tmp_path)).tables[schema.LEDGER], "amount_usd"
    ) == [2]
