"""Run the salted code paths on skewed data and compare their results with reference SQL."""

from datetime import datetime, timedelta

import pytest

from closeline import crosscheck, reports
from closeline.plans import (
    cash_receipts,
    clean_books,
    derivations,
    enforced_load,
    incremental,
)
from closeline.streaming import recurring
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import assert_same_rows, connect_duckdb, get_physical_plan
from tests.sample_books import write_books

HOT_KEY_ROWS = range(1000)


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write a skewed dataset and return its path.

    Customer C1 is the hot key for child customers, projects, invoices, payments and subscription versions.
    One vendor bill and one corrected entry are the hot keys in the ledger.
    """
    tables = generate_edge_case_rows(seed=12)
    tables["customers"][1]["region_id"] = "R10"
    tables["customers"] += [
        {"customer_id": f"K{n}", "parent_customer_id": "C1"} for n in HOT_KEY_ROWS
    ]
    tables["projects"] += [{"project_id": f"Q{n}"} for n in HOT_KEY_ROWS]
    tables["project_financials"] += [
        {"project_id": f"Q{n}", "revenue_usd": n} for n in HOT_KEY_ROWS
    ]
    tables["invoices"] += [
        {"invoice_id": f"H{n}", "outstanding_usd": n, "invoice_amount_usd": 50}
        for n in HOT_KEY_ROWS
    ]
    tables["payments"] += [
        {"payment_id": 10**9 + n, "invoice_id": None, "amount_usd": 50 + n % 2 * 7}
        for n in HOT_KEY_ROWS
    ]
    tables["subscriptions"] += [
        {
            "loaded_at": datetime(2026, 7, 9) + timedelta(seconds=n),
            "recognized_revenue_usd": n,
        }
        for n in HOT_KEY_ROWS
    ]
    duplicate_bill = {
        "entry_type": "Vendor",
        "memo": "Bill 7",
        "project_id": "missing",
        "corrects_entry_id": 10**9,
    }
    tables["ledger"] += [{"entry_id": 10**9}] + [
        {**duplicate_bill, "entry_id": 10**9 + 1 + n} for n in HOT_KEY_ROWS
    ]
    return write_books(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "ar_aging",
        "project_margin",
        "customer_revenue_monthly",
        "audit_fk_violations",
        "duplicate_posting_suspects",
        "ledger_correction_chains",
    ],
)
def test_report_salts_hot_keys_and_matches_reference_sql(shuffling_spark, skewed, name):
    report_df = getattr(reports, name)(shuffling_spark, skewed)
    assert "_salt" in get_physical_plan(report_df)
    assert_same_rows(
        report_df.collect(),
        connect_duckdb(skewed).sql(crosscheck.load_query(name)).fetchall(),
    )


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        (reports.customer_group_concentration, "customer_group_concentration"),
        (cash_receipts.apply_cash_receipts, "cash_applications"),
        (recurring.replay_arr_bridge, "restated_arr_bridge"),
        (derivations.rebuild_invoice_status, "invoice_status_differences"),
        (enforced_load.load_enforcing_links, "enforced_load_outcomes"),
        (incremental.track_restatements, "mrr_history"),
        (reports.postings_against_mrr_as_known, "postings_against_mrr_as_known"),
        (clean_books.rebuild_clean_books, "cleaning_outcomes"),
    ],
)
def test_multi_step_jobs_match_reference_sql(shuffling_spark, skewed, run, statement):
    expected = connect_duckdb(skewed).sql(crosscheck.load_query(statement)).fetchall()
    assert_same_rows(run(shuffling_spark, skewed).collect(), expected)
