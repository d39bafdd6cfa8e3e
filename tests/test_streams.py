"""Streaming tests that add input one file at a time and restart the query from its checkpoint for each file."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from closeline import crosscheck
from closeline.periods import DEFAULT_CLOSE
from closeline.sources import schema
from closeline.sources.stored import StoredTable
from closeline.streaming import actuals, recurring, runtime, sessions
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_values,
    collect_sorted,
)
from tests.sample_books import write_table


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files for one table."""

    def __init__(self, spark, base_dir, table):
        self.folder = base_dir / f"{table.name}.parquet"
        self.table = table
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = runtime.read_feed(spark, str(self.folder), table)

    def deliver(self, *rows: dict) -> None:
        write_table(self.folder / f"{next(self.numbers)}.parquet", self.table, rows)


def test_deduplicates_postings_and_quarantines_invalid_codes(
    spark, books, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "BATCHES_PER_COMPACTION", 1)
    ledger = FileStreamSource(spark, tmp_path, schema.LEDGER)
    output_dir = f"{tmp_path}/out"
    valid_row = {"entry_id": 1, "amount_usd": 10}
    null_region_row = {"entry_id": 2, "region_id": None, "memo": "kept whole"}
    new_rows = [{"entry_id": 3, "amount_usd": 5}, {"entry_id": 4, "account_id": "X"}]
    for batch in (
        [valid_row, null_region_row],
        [valid_row, null_region_row, *new_rows],
    ):
        ledger.deliver(*batch)
        runtime.run_available_now(
            spark,
            actuals.running_actuals(ledger.stream, books(), output_dir),
            output_dir,
        )
    assert collect_values(
        StoredTable(spark, f"{output_dir}/running_actuals").read(),
        "entry_count",
        "amount_usd",
    ) == [(2, 15)]
    rejected_df = StoredTable(spark, f"{output_dir}/refused_postings").read()
    assert collect_sorted(rejected_df, "memo", "broken_column") == [
        (None, "account_id"),
        ("kept whole", "region_id"),
    ]


def test_credit_clears_budget_overrun_alert(spark, books, tmp_path):
    ledger = FileStreamSource(spark, tmp_path, schema.LEDGER)
    output_dir = f"{tmp_path}/out"
    books_with_budget = books(plan=[{"account_id": "A7010", "amount_usd": 100}])

    def post_and_collect_alerts(entry_id, amount):
        ledger.deliver(
            {"entry_id": entry_id, "account_id": "A7010", "amount_usd": amount}
        )
        writer = actuals.budget_overruns(
            ledger.stream, books_with_budget, DEFAULT_CLOSE.plan_year, output_dir
        )
        runtime.run_available_now(spark, writer, output_dir)
        return collect_values(
            StoredTable(spark, f"{output_dir}/budget_overruns").read(),
            "budget_owner",
            "overrun_usd",
        )

    assert post_and_collect_alerts(1, 120) == [("Head of Professional Services", 20)]
    assert post_and_collect_alerts(2, -20) == []


def test_only_newer_version_updates_arr_bridge_balance(spark, tmp_path):
    billing = FileStreamSource(spark, tmp_path, schema.SUBSCRIPTIONS)
    output_dir = f"{tmp_path}/out"

    def ingest_and_collect_bridge(load_day, ending_mrr):
        billing.deliver(
            {"loaded_at": f"2026-07-0{load_day}", "ending_mrr_usd": ending_mrr}
        )
        runtime.run_available_now(
            spark, recurring.arr_bridge(billing.stream, output_dir), output_dir
        )
        bridge_df = StoredTable(spark, f"{output_dir}/arr_bridge").read()
        return collect_values(
            bridge_df, "ending_arr_usd", "active_customers", "restated_customers"
        )

    assert ingest_and_collect_bridge(5, 10) == [(120, 1, 0)]
    assert ingest_and_collect_bridge(5, 10) == [(120, 1, 0)]
    assert ingest_and_collect_bridge(1, 99) == [(120, 1, 1)]
    assert ingest_and_collect_bridge(9, None) == [(0, 0, 1)]


def test_restatement_accesses_state_only_for_its_month_and_customer_block(
    spark, tmp_path
):
    billing = FileStreamSource(spark, tmp_path, schema.SUBSCRIPTIONS)
    output_dir = f"{tmp_path}/out"

    def ingest_and_get_state_metrics(*rows):
        billing.deliver(*rows)
        query = runtime.start(
            spark,
            recurring.arr_bridge(billing.stream, output_dir),
            output_dir,
            3,
            availableNow=True,
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        return (
            state.numShufflePartitions,
            state.numRowsUpdated,
            state.customMetrics["rocksdbGetCount"],
        )

    june_rows = [{"customer_id": f"C{n:06d}", "ending_mrr_usd": 1} for n in range(3000)]
    assert ingest_and_get_state_metrics(
        *june_rows, *({**row, "month_start": "2026-05-01"} for row in june_rows)
    ) == (3, 6, 6)
    assert ingest_and_get_state_metrics(
        {"customer_id": "C000007", "ending_mrr_usd": 3, "loaded_at": "2026-07-09"}
    ) == (3, 1, 1)
    assert collect_sorted(
        StoredTable(spark, f"{output_dir}/arr_bridge").read(), "ending_arr_usd"
    ) == [12 * 3000, 12 * 3002]


def test_edge_case_customer_ids_have_separate_state(spark, tmp_path):
    billing = FileStreamSource(spark, tmp_path, schema.SUBSCRIPTIONS)
    ledger = FileStreamSource(spark, tmp_path, schema.LEDGER)
    customer_ids = [
        "",
        "\x00",
        "1",
        "01",
        "C1",
        "c1",
        "C1 ",
        "C1001",
        "C2001",
        "éé",
        "🙂",
    ]
    output_dir = f"{tmp_path}/out"
    expected = [
        (customer_id, amount) for amount, customer_id in enumerate(customer_ids, 1)
    ]
    billing.deliver(
        *(
            {"customer_id": customer_id, "recognized_revenue_usd": amount}
            for customer_id, amount in expected
        )
    )
    runtime.run_available_now(
        spark,
        recurring.revenue_tie_out(billing.stream, ledger.stream, output_dir),
        output_dir,
    )
    assert collect_sorted(
        recurring.open_breaks(spark, output_dir), "customer_id", "subledger_usd"
    ) == sorted(expected)


def test_reconciliation_break_clears_when_matching_record_arrives(spark, tmp_path):
    billing = FileStreamSource(spark, tmp_path, schema.SUBSCRIPTIONS)
    ledger = FileStreamSource(spark, tmp_path, schema.LEDGER)
    output_dir = f"{tmp_path}/out"

    def run_tie_out():
        runtime.run_available_now(
            spark,
            recurring.revenue_tie_out(billing.stream, ledger.stream, output_dir),
            output_dir,
        )
        return collect_values(
            StoredTable(spark, f"{output_dir}/revenue_tie_out").read(),
            "difference_usd",
            "open_breaks",
            "status",
        )

    ledger.deliver({"amount_usd": 10})
    assert run_tie_out() == [(-10, 1, "FAIL")]
    assert collect_values(recurring.open_breaks(spark, output_dir)) == [
        ("C1", "2026-06-01", 0, 10)
    ]
    ledger.deliver({"amount_usd": 10})
    billing.deliver({"recognized_revenue_usd": "10.05"})
    assert run_tie_out() == [(0.05, 0, "PASS")]
    assert collect_values(recurring.open_breaks(spark, output_dir)) == []


@pytest.mark.parametrize(
    ("job", "stopped_table", "statement"),
    [
        (actuals.replay_running_actuals, "running_actuals", "running_actuals"),
        (actuals.replay_budget_overruns, "budget_overruns", "budget_overruns"),
        (recurring.replay_arr_bridge, "arr_bridge", "restated_arr_bridge"),
        (recurring.replay_revenue_tie_out, "revenue_tie_out", "revenue_tie_out"),
        (sessions.replay_posting_sessions, "posting_sessions", "posting_sessions"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, source, tmp_path, stop_at_commit, job, stopped_table, statement
):
    source_dir = source(**generate_edge_case_rows(seed=10))
    stop_at_commit(stopped_table, 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, source_dir, str(tmp_path), batches=2)
    resumed_df = job(spark, source_dir, str(tmp_path), batches=2)
    assert_same_rows(
        resumed_df.collect(),
        connect_duckdb(source_dir).sql(crosscheck.load_query(statement)).fetchall(),
    )


def test_is_new_batch_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(spark.range(1), progress=4)
    assert [runtime.is_new_batch(table, batch_id) for batch_id in (4, 5)] == [
        False,
        True,
    ]
    with pytest.raises(RuntimeError, match="checkpoint"):
        runtime.is_new_batch(table, 0)


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path):
    billing = FileStreamSource(spark, tmp_path, schema.SUBSCRIPTIONS)
    for customer_id in "ABCD":
        billing.deliver({"customer_id": customer_id, "ending_mrr_usd": 1})
    bridge_df = recurring.replay_arr_bridge(
        spark, str(tmp_path), f"{tmp_path}/out", batches=2
    )
    assert collect_values(bridge_df, "active_customers") == [4]
    assert StoredTable(spark, f"{tmp_path}/out/arr_bridge").progress() == 1
    assert not (tmp_path / "out" / "replayed").exists()


@pytest.mark.parametrize("n_files", [4, 8])
def test_batch_and_state_partition_counts_scale_with_input_size(
    spark, tmp_path, monkeypatch, n_files
):
    billing = FileStreamSource(spark, tmp_path, schema.SUBSCRIPTIONS)
    for _ in range(n_files):
        billing.deliver({})
    file_bytes = (billing.folder / "0.parquet").stat().st_size
    monkeypatch.setattr(runtime, "MAX_BATCH_BYTES", 2 * file_bytes)
    monkeypatch.setattr(runtime, "SOURCE_BYTES_PER_STATE_PARTITION", 1)
    batch_sizes, output_dir = [], f"{tmp_path}/out"
    stream_df = runtime.replay_table(
        spark, str(tmp_path), schema.SUBSCRIPTIONS, output_dir, batches=1
    )
    runtime.run_available_now(
        spark,
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        output_dir,
    )
    assert batch_sizes == [2] * (n_files // 2)
    assert (
        runtime.estimate_state_partitions(spark, str(tmp_path), schema.SUBSCRIPTIONS)
        == n_files * file_bytes
    )


@pytest.mark.parametrize("repeats", [0, 2000])
def test_replay_uses_map_in_arrow_only_when_entry_id_is_skewed(
    shuffling_spark, source, tmp_path, repeats
):
    source_dir = source(
        ledger=[*({"entry_id": n} for n in range(2000)), *[{"entry_id": 7}] * repeats]
    )
    batch_sizes = []
    stream_df = runtime.replay_table(
        shuffling_spark, source_dir, schema.LEDGER, str(tmp_path)
    )
    assert (
        "MapInArrow" in stream_df._jdf.queryExecution().analyzed().toString()
    ) == bool(repeats)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    runtime.run_available_now(shuffling_spark, writer, str(tmp_path))
    assert 2000 <= sum(batch_sizes) <= 2003
