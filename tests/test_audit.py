import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from closeline import reports
from closeline.operators import audit, controls, integrity, reconciliation, validation
from closeline.operators.controls import Check
from closeline.sources import schema
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import collect_values, collect_sorted
from tests.sample_books import TABLES


def test_profile_reports_null_counts_and_declared_schema(books):
    tables = {
        name: rows
        for name, rows in generate_edge_case_rows(seed=3).items()
        if TABLES[name] not in schema.AUXILIARY_TABLES
    }
    profile = {
        (row[0], row[2]): (row[1], *row[3:])
        for row in audit.profile_columns(books(**tables)).collect()
    }
    assert len(profile) == sum(len(table.columns) for table in schema.TABLES)
    for name, rows in tables.items():
        for column in TABLES[name].columns:
            assert profile[TABLES[name].name, column][-1] == sum(
                row[column] is None for row in rows
            )
    assert profile["fact_subscription_mrr", "month_start"] == (0, "date", True, 2, 0)
    assert profile["fact_subscription_mrr", "customer_id"][:4] == (
        1,
        "string",
        False,
        1,
    )
    assert profile["dim_region", "revenue_weight"] == (6, "decimal(18,4)", True, 0, 0)


def test_samples_are_source_rows_numbered_from_one(books):
    dataset = books(**generate_edge_case_rows(seed=3))
    samples = audit.sample_rows(dataset).collect()
    for table in schema.TABLES:
        source_counts = Counter(map(tuple, dataset.table(table).collect()))
        table_samples = sorted(
            (row.sample_no, row.row_json)
            for row in samples
            if row.table_name == table.name
        )
        assert [sample_no for sample_no, _ in table_samples] == list(
            range(1, min(5, source_counts.total()) + 1)
        )
        for row_json, sample_count in Counter(
            row_json for _, row_json in table_samples
        ).items():
            values = json.loads(row_json, parse_float=Decimal)
            cells = [values.get(column) for column in table.columns]
            assert sample_count <= sum(
                n for row, n in source_counts.items() if all(map(same_cell, cells, row))
            )


def same_cell(in_json, stored) -> bool:
    if isinstance(stored, date) and in_json is not None:
        return type(stored).fromisoformat(in_json) == stored
    return in_json == stored


def test_null_id_is_orphan_but_not_foreign_key_violation(books):
    dataset = books(
        subscriptions=[{"customer_id": key} for key in ("C1", None, "c1", "")]
    )
    assert collect_sorted(integrity.find_subscription_orphans(dataset)) == [
        None,
        "",
        "c1",
    ]
    assert collect_sorted(
        integrity.find_violations(dataset), "row_key", "missing_value"
    ) == [
        ("c1|2026-06-01", "c1"),
        ("|2026-06-01", ""),
    ]


def test_null_keys_group_together_as_duplicates(books):
    dataset = books(
        subscriptions=[{"customer_id": key} for key in (None, None, "C1", "C1 ")]
    )
    assert collect_values(audit.find_duplicate_keys(dataset)) == [
        ("fact_subscription_mrr", "<null>|2026-06-01", 2)
    ]


def test_difference_equal_to_tolerance_passes(books):
    invoices = [
        {"invoice_amount_usd": 100, "amount_paid_usd": paid}
        for paid in ("99.99", "99.98")
    ]
    result = validation.check_identities(
        books(invoices=invoices), [validation.INVOICE_BALANCE]
    )
    assert collect_values(result, "max_difference", "failing_rows") == [(0.02, 1)]


def test_null_operand_passes_and_empty_table_has_null_failure_count(books):
    def collect_failure_counts(rows):
        result_df = validation.check_identities(
            books(subscriptions=rows), [validation.MRR_ROLLFORWARD]
        )
        return collect_values(result_df, "failing_rows")

    assert collect_failure_counts([{"ending_mrr_usd": 5, "churn_mrr_usd": None}]) == [0]
    assert collect_failure_counts([]) == [None]


def test_range_rules_at_boundary_values(books):
    dataset = books(
        headcount=[{"fte": fte} for fte in ("0", "0.01", "1", "1.01", None)],
        utilization=[
            {"utilization_rate": 1},
            {"bench_hours": -1, "available_hours": None},
            {"billable_hours": 999},
        ],
    )
    assert collect_sorted(
        validation.find_out_of_range_rows(dataset, schema.HEADCOUNT), "fte"
    ) == [0, 1.01]
    assert collect_values(
        validation.find_out_of_range_rows(dataset, schema.UTILIZATION), "employee_id"
    ) == ["E2"]


def test_tie_outs_tolerate_five_cents_and_fail_when_one_side_is_missing(books):
    controls_df = controls.evaluate_controls(
        books(
            subscriptions=[{"recognized_revenue_usd": "10.05"}],
            project_financials=[{"revenue_usd": "9.94"}],
            headcount=[{"total_personnel_cost_usd": 0}],
            ledger=[{"amount_usd": 10}, {"account_id": "A4020", "amount_usd": 10}],
        )
    )
    rows = collect_values(controls_df, "check_order", "difference", "status")
    assert rows[:3] == [(1, 0.05, "PASS"), (2, -0.06, "FAIL"), (3, None, "FAIL")]
    assert [row[0] for row in rows] == list(range(1, 10))


def test_offsetting_errors_pass_controls_but_fail_row_level_checks(books):
    dataset = books(
        invoices=[{"invoice_amount_usd": 5}, {"outstanding_usd": 5}],
        subscriptions=[{"customer_id": "C1", "recognized_revenue_usd": 7}],
        ledger=[{"customer_id": None, "amount_usd": 7}],
    )
    controls_df = controls.evaluate_controls(
        dataset, [Check.SUBSCRIPTION_REVENUE, Check.INVOICE_BALANCES]
    )
    assert collect_values(controls_df, "status") == ["PASS", "PASS"]
    assert collect_values(
        validation.check_identities(dataset, [validation.INVOICE_BALANCE]),
        "failing_rows",
    ) == [2]
    assert collect_sorted(
        reconciliation.find_subledger_breaks(dataset),
        "item_id",
        "difference_usd",
        "break_type",
    ) == [
        ("<null>", -7, "missing_in_subledger"),
        ("C1", 7, "missing_in_ledger"),
    ]


def test_chart_file_configures_tie_out_accounts(spark, source):
    source_dir = source(
        subscriptions=[{"recognized_revenue_usd": 7}],
        ledger=[{"account_id": "4110", "amount_usd": 7}],
    )
    chart_file = Path(source_dir) / "chart.json"
    chart_file.write_text('{"subscription_accounts": ["4100", "4110"]}')
    controls_df = reports.control_subscription_revenue(spark, source_dir)
    assert collect_values(controls_df, "status", "fix_location") == [
        ("PASS", "fact_subscription_mrr vs 4100/4110")
    ]

    chart_file.write_text('{"subscription_accounts": "4110"}')
    with pytest.raises(ValueError, match="subscription_accounts"):
        reports.control_subscription_revenue(spark, source_dir)
