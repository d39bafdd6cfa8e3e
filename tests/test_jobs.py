"""Test the output, resumability and idempotency of jobs that write stored tables."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from closeline import Books, Close, crosscheck
from closeline.operators import integrity
from closeline.operators.planning import Rates
from closeline.plans import derivations, incremental
from closeline.plans.enforced_load import load_enforcing_links
from closeline.plans.publishing import publish_views
from closeline.plans.review import month_end_review
from closeline.sources import schema
from closeline.sources.stored import StoredTable
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_values,
    collect_sorted,
)
from tests.sample_books import write_table


def assert_matches_sql(df, source_dir: str, query_name: str) -> None:
    assert_same_rows(
        df.collect(),
        connect_duckdb(source_dir).sql(crosscheck.load_query(query_name)).fetchall(),
    )


def test_review_is_recomputed_when_settings_or_data_change(spark, source, tmp_path):
    goal_row = {"month_start": "2026-01-01", "scenario": "Goal", "amount_usd": 9}
    source_dir = source(ledger=[{"amount_usd": 5}], plan=[goal_row])

    def compute_actual_and_budget(**settings):
        month_end_review(spark, source_dir, str(tmp_path), **settings)
        return max(
            collect_values(
                StoredTable(spark, f"{tmp_path}/variance_ranking").read(),
                "actual_ytd_usd",
                "budget_ytd_usd",
            )
        )

    assert compute_actual_and_budget(close=Close(date(2026, 5, 31))) == (0, 0)
    assert compute_actual_and_budget() == (5, 0)
    (Path(source_dir) / "chart.json").write_text('{"budget_scenario": "Goal"}')
    assert compute_actual_and_budget() == (5, 9)
    write_table(
        Path(source_dir) / "fact_gl_actuals.parquet", schema.LEDGER, [{"amount_usd": 7}]
    )
    assert compute_actual_and_budget() == (7, 9)


def test_publish_views_replaces_existing_view(spark, source):
    spark.range(3).createOrReplaceTempView("v_monthly_pnl")
    publish_views(spark, source(ledger=[{"amount_usd": 5}]))
    assert collect_values(spark.sql("SELECT total_revenue_usd FROM v_monthly_pnl")) == [
        5
    ]


def test_foreign_key_rejections_cascade_and_are_overwritten_on_rerun(
    either_spark, source, tmp_path
):
    source_dir = source(
        customers=[{"customer_id": "C1"}, {"customer_id": "C2", "region_id": "R99"}],
        projects=[{"project_id": "P1"}, {"project_id": "P2", "customer_id": "C2"}],
        ledger=[
            {"customer_id": None},
            {"project_id": "P2", "memo": "kept"},
            {"account_id": "", "project_id": "P2"},
        ],
    )
    load_enforcing_links(
        either_spark, source(ledger=[{"region_id": "stale"}, {}]), str(tmp_path)
    )
    load_enforcing_links(either_spark, source_dir, str(tmp_path))
    accepted_books = Books.open(either_spark, f"{tmp_path}/accepted")
    assert collect_values(accepted_books.ledger, "entry_id") == [1]
    assert integrity.find_violations(accepted_books).isEmpty()
    rejected_df = StoredTable(
        either_spark, f"{tmp_path}/refused/fact_gl_actuals"
    ).read()
    assert collect_sorted(rejected_df, "memo", "broken_column") == [
        (None, "account_id"),
        ("kept", "project_id"),
    ]


def test_derivations_store_all_rows_but_return_only_differences(
    spark, source, tmp_path
):
    consistent_row = {
        "customer_id": "C1",
        "opening_mrr_usd": 10,
        "ending_mrr_usd": 10,
        "recognized_revenue_usd": 10,
    }
    source_dir = source(
        subscriptions=[
            consistent_row,
            {**consistent_row, "customer_id": "C2", "ending_mrr_usd": 20},
        ],
        invoices=[{"invoice_status": "Paid"}, {"invoice_status": "Open"}],
    )
    for job, table_name in [
        (derivations.rebuild_mrr_movements, "mrr_movements"),
        (derivations.rebuild_ratable_revenue, "ratable_revenue"),
        (derivations.rebuild_invoice_status, "invoice_status"),
    ]:
        assert job(spark, source_dir, str(tmp_path)).count() == 1
        assert StoredTable(spark, f"{tmp_path}/{table_name}").read().count() == 2


def test_budget_rebuild_overwrites_only_its_own_plan_version(spark, source, tmp_path):
    source_dir = source(ledger=[{"month_start": "2025-01-01", "amount_usd": 100}])

    def build_version(version, rate, year=2026):
        growth_rates = Rates({}, otherwise=Decimal(rate))
        derivations.build_budget(
            spark,
            source_dir,
            str(tmp_path),
            year=year,
            version=version,
            growth=growth_rates,
        )
        return collect_sorted(
            StoredTable(spark, f"{tmp_path}/budgets").read(),
            "plan_version",
            "amount_usd",
        )

    build_version("Board's", "0.1")
    build_version("Stretch", "0.2")
    assert build_version("Stretch", "0.3") == [("Board's", 110), ("Stretch", 130)]
    assert build_version("Stretch", "0.3", year=2030) == [("Board's", 110)]


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (incremental.upsert_invoices, "current_invoices", "current_invoices"),
        (incremental.track_restatements, "mrr_history", "mrr_history"),
        (incremental.refresh_actuals, "monthly_actuals", "refreshed_actuals"),
    ],
)
def test_incremental_job_resumes_after_interruption_and_is_idempotent(
    spark, source, tmp_path, stop_at_commit, job, table, statement
):
    source_dir = source(**generate_edge_case_rows(seed=9))
    stored_table = StoredTable(spark, f"{tmp_path}/{table}")
    stop_at_commit(table, 2)
    with pytest.raises(InterruptedError):
        job(spark, source_dir, str(tmp_path))
    assert len(stored_table.progress()) == 1 and stored_table.read().count() > 0

    assert_matches_sql(job(spark, source_dir, str(tmp_path)), source_dir, statement)
    final_snapshot = stored_table.current()
    job(spark, source_dir, str(tmp_path))
    assert stored_table.current() == final_snapshot


def test_older_batch_does_not_overwrite_newer_invoices(spark, books, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    june_df = books(invoices=[{"invoice_id": "A", "outstanding_usd": None}]).invoices
    unpaid_in_may = {"as_of_date": "2026-05-31", "outstanding_usd": 9}
    may_df = books(
        invoices=[{"invoice_id": invoice_id, **unpaid_in_may} for invoice_id in "AB"]
    ).invoices
    for batch_df in (june_df, may_df, june_df):
        incremental.merge_invoice_delivery(table, batch_df)
    assert collect_sorted(
        incremental.read_invoices(table), "invoice_id", "outstanding_usd"
    ) == [("A", None), ("B", 9)]


def test_upsert_writes_only_changed_invoices(spark, source, tmp_path, monkeypatch):
    may_rows = [
        {"invoice_id": f"INV{n}", "as_of_date": "2026-05-31", "outstanding_usd": 1}
        for n in range(1000)
    ]
    table = StoredTable(spark, f"{tmp_path}/current_invoices")
    incremental.upsert_invoices(spark, source(invoices=may_rows), str(tmp_path))
    initial_locations = set(table.locations())

    updated_rows = [{"invoice_id": f"INV{n}"} for n in range(7, 1000, 100)]
    stale_rows = [{**row, "as_of_date": "2026-04-30"} for row in may_rows]
    current_df = incremental.upsert_invoices(
        spark, source(invoices=updated_rows + stale_rows), str(tmp_path)
    )
    assert collect_sorted(current_df, "outstanding_usd") == [0] * 10 + [1] * 990
    assert (
        initial_locations < set(table.locations())
        and spark.read.parquet(*set(table.locations()) - initial_locations).count()
        == 10
    )

    monkeypatch.setattr(incremental, "MERGES_PER_COMPACTION", 3)
    incremental.upsert_invoices(
        spark, source(invoices=[{"as_of_date": "2026-07-31"}]), str(tmp_path)
    )
    assert collect_sorted(table.read(), "outstanding_usd") == [0] * 11 + [1] * 989
    assert len(table.locations()) == 1 and len(table.superseded()) == 4


def test_upsert_ingests_new_batch_with_same_row_count_and_date(spark, source, tmp_path):
    incremental.upsert_invoices(
        spark, source(invoices=[{"invoice_id": "A"}]), str(tmp_path)
    )
    current_df = incremental.upsert_invoices(
        spark, source(invoices=[{"invoice_id": "B"}]), str(tmp_path)
    )
    assert collect_sorted(current_df, "invoice_id") == ["A", "B"]


def test_history_ingests_new_version_from_batch_with_same_row_count(
    spark, source, tmp_path
):
    incremental.track_restatements(
        spark, source(subscriptions=[{"loaded_at": "2026-07-01"}]), str(tmp_path)
    )
    history_df = incremental.track_restatements(
        spark, source(subscriptions=[{"loaded_at": "2026-07-09"}]), str(tmp_path)
    )
    assert collect_sorted(history_df, "version_no", "superseded_at") == [
        (1, "2026-07-09 00:00:00"),
        (2, None),
    ]


def test_refresh_detects_changed_amount_or_month_with_same_row_count(
    spark, source, tmp_path
):
    for month, amount in [("2026-06-01", 10), ("2026-06-01", 99), ("2026-05-01", 99)]:
        source_dir = source(ledger=[{"month_start": month, "amount_usd": amount}])
        refreshed_df = incremental.refresh_actuals(spark, source_dir, str(tmp_path))
        assert collect_values(refreshed_df, "month_start", "amount_usd") == [
            (month, amount)
        ]


def test_late_arriving_version_is_inserted_into_history_in_order(
    spark, source, tmp_path
):
    versions = [
        {"loaded_at": f"2026-07-0{day}", "recognized_revenue_usd": day * 10}
        for day in (1, 9, 4)
    ]
    null_customer_row = {"customer_id": None, "recognized_revenue_usd": 3}
    incremental.track_restatements(
        spark, source(subscriptions=[*versions[:2], null_customer_row]), str(tmp_path)
    )
    history_df = incremental.track_restatements(
        spark, source(subscriptions=[*versions, null_customer_row]), str(tmp_path)
    )
    assert collect_sorted(
        history_df, "version_no", "superseded_at", "revenue_change_usd"
    ) == [
        (1, "2026-07-04 00:00:00", None),
        (2, "2026-07-09 00:00:00", 30),
        (3, None, 50),
    ]
    assert collect_values(
        StoredTable(spark, f"{tmp_path}/mrr_without_customer").read(),
        "recognized_revenue_usd",
    ) == [3]


def test_refresh_rewrites_only_affected_month_partitions(spark, source, tmp_path):
    historical_rows = [
        {
            "month_start": f"2026-0{month}-01",
            "posted_at": "2026-04-01",
            "amount_usd": 10,
        }
        for month in (1, 2, 3)
    ]
    late_row = {"month_start": "2026-02-01", "posted_at": "2026-07-03", "amount_usd": 1}
    table = StoredTable(spark, f"{tmp_path}/monthly_actuals")
    incremental.refresh_actuals(
        spark, source(ledger=[*historical_rows, late_row]), str(tmp_path)
    )
    initial_locations = set(table.locations())

    refreshed_df = incremental.refresh_actuals(
        spark, source(ledger=[*historical_rows, late_row, late_row]), str(tmp_path)
    )
    assert collect_sorted(refreshed_df, "amount_usd", "refresh_count") == [
        (10, 0),
        (10, 0),
        (12, 1),
    ]
    assert [
        Path(location).name for location in set(table.locations()) - initial_locations
    ] == ["month_start=2026-02-01"]


def test_refresh_rejects_batch_boundary_change_that_would_double_count(
    spark, source, tmp_path
):
    source_dir = source(ledger=[{"posted_at": "2026-05-20", "amount_usd": 10}])
    incremental.refresh_actuals(spark, source_dir, str(tmp_path))
    with pytest.raises(ValueError, match="2026-05-01"):
        incremental.refresh_actuals(
            spark, source_dir, str(tmp_path), first_monthly_load=date(2026, 6, 1)
        )
