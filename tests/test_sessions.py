from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from closeline import Books, crosscheck
from closeline.sources import schema
from closeline.sources.stored import StoredTable
from closeline.streaming import runtime, sessions
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted
from tests.test_streams import FileStreamSource


def make_journal_entry(entry_id: int, posted_at: str) -> dict:
    return {
        "entry_id": entry_id,
        "posted_at": f"2026-{posted_at}",
        "amount_usd": entry_id,
    }


def test_late_entry_merges_sessions_and_is_reported_once_after_restart(
    spark, tmp_path, stop_at_commit
):
    ledger_source = FileStreamSource(spark, tmp_path, schema.LEDGER)
    output_dir = f"{tmp_path}/out"

    def run_and_collect_sessions() -> list:
        runtime.run_available_now(
            spark,
            sessions.posting_sessions(ledger_source.stream, output_dir),
            output_dir,
            2,
        )
        sessions_df = StoredTable(spark, f"{output_dir}/posting_sessions").read()
        return collect_sorted(sessions_df, "amount_usd", "entry_count", "after_close")

    ledger_source.deliver(
        make_journal_entry(1, "07-04 23:00"),
        make_journal_entry(2, "07-06 00:00"),
        make_journal_entry(4, "07-20 12:00"),
    )
    assert run_and_collect_sessions() == [(1, 1, False), (2, 1, True), (4, 1, True)]

    ledger_source.deliver(
        make_journal_entry(1, "07-04 23:00"),
        make_journal_entry(8, "07-05 12:00"),
        make_journal_entry(16, "07-13 12:00"),
        make_journal_entry(32, "09-01 00:00"),
    )
    stop_at_commit("posting_sessions")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_and_collect_sessions()
    assert run_and_collect_sessions() == [
        (4, 1, True),
        (11, 3, False),
        (16, 1, True),
        (32, 1, True),
    ]
    late_postings_df = StoredTable(spark, f"{output_dir}/late_postings").read()
    assert collect_sorted(late_postings_df, "entry_id", "entry_type", "watermark") == [
        (8, "Unknown", "2026-07-13 12:00:00")
    ]


def test_exact_gap_duration_starts_new_session_regardless_of_time_zone(spark, source):
    new_york_spark = spark.newSession()
    # Daylight saving time starts in this zone on 8 March 2026, skipping an hour.
    new_york_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamps = ["03-06 12:00:00.000001", "03-07 12:00", "03-08 12:00", "03-08 12:00"]
    ledger_df = Books.open(
        new_york_spark,
        source(
            ledger=[
                make_journal_entry(2**n, posted_at)
                for n, posted_at in enumerate(timestamps)
            ]
        ),
    ).ledger
    assert collect_sorted(sessions.sessionize_ledger(ledger_df), "amount_usd") == [
        3,
        12,
    ]
    assert collect_sorted(
        sessions.sessionize_ledger(ledger_df, timedelta(hours=25)), "amount_usd"
    ) == [15]


def test_batch_sessionization_matches_reference_sql(spark, source):
    source_dir = source(**generate_edge_case_rows(seed=5))
    expected = (
        connect_duckdb(source_dir)
        .sql(crosscheck.load_query("posting_sessions"))
        .fetchall()
    )
    assert_same_rows(
        sessions.sessionize_ledger(Books.open(spark, source_dir).ledger).collect(),
        expected,
    )
