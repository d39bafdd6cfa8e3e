import pytest

from closeline import Books, reports
from closeline.functions import repeats
from closeline.operators import cleaning
from closeline.plans.clean_books import rebuild_clean_books
from closeline.sources import schema
from closeline.sources.stored import StoredTable
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted


def test_each_source_row_gets_the_first_outcome_that_applies(books, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_PER_LOT", 2)
    table = schema.SUBSCRIPTIONS
    rows = [
        *[{"customer_id": name} for name in [" c1"] * 5 + ["C1", "C1"]],
        {"customer_id": "C2", "region_id": "X", "loaded_at": "2026-06-01"},
        {"customer_id": "c2 ", "region_id": None},
        *[
            {"customer_id": "", "region_id": region}
            for region in ("r10", "r10", " R10")
        ],
        {"customer_id": None, "loaded_at": "2026-06-01"},
        {"customer_id": "É\t"},
    ]
    judged = cleaning.classify_rows(
        books(subscriptions=[{**row, "recognized_revenue_usd": 2} for row in rows]),
        table,
    )
    assert collect_sorted(
        cleaning.outcomes(judged, table), "outcome", "row_count", "control_total"
    ) == [
        ("copy", 8, 16),
        ("kept", 3, 6),
        ("quarantined", 1, 2),
        ("repaired", 1, 2),
        ("superseded", 1, 2),
    ]
    assert collect_sorted(cleaning.get_clean_rows(judged, table), "customer_id") == [
        None,
        None,
        "C1",
        "É\t",
    ]
    assert collect_sorted(
        cleaning.get_removed_rows(judged, table), "outcome", "customer_id", "region_id"
    ) == [
        *[("copy", "", "r10")] * 2,
        *[("copy", " c1", "R10")] * 5,
        ("copy", "C1", "R10"),
        ("quarantined", "c2 ", None),
        ("superseded", "C2", "X"),
    ]
    assert collect_sorted(
        cleaning.repaired_ids(judged, table),
        "old_value",
        "new_value",
        "outcome",
        "row_count",
    ) == [
        ("", None, "copy", 2),
        ("", None, "repaired", 1),
        (" R10", "R10", "repaired", 1),
        (" c1", "C1", "copy", 5),
        ("c2 ", "C2", "quarantined", 1),
        ("r10", "R10", "copy", 2),
    ]


def test_the_outputs_account_for_the_source_and_cleaning_them_changes_nothing(
    spark, source, tmp_path
):
    def stored(name: str):
        return StoredTable(spark, f"{tmp_path}/{name}").read()

    folder = source(**generate_edge_case_rows(seed=8))
    outcomes = rebuild_clean_books(spark, folder, str(tmp_path)).collect()
    raw = Books.open(spark, folder)
    clean = Books.open(spark, f"{tmp_path}/clean")
    once = {table: clean.table(table).collect() for table in schema.TABLES}
    for table in schema.FACTS:
        staying = sum(
            row.row_count
            for row in outcomes
            if row[0] == table.name and row[1] in ("kept", "repaired")
        )
        assert (
            len(once[table])
            == staying
            == raw.table(table).count() - stored(f"removed/{table.name}").count()
        )
    assert_same_rows(once[schema.CUSTOMERS], raw.customers.collect())
    for report in (reports.close_control_report, reports.monthly_pnl):
        assert_same_rows(
            stored(report.__name__).collect(),
            report(spark, f"{tmp_path}/clean").collect(),
        )

    again = rebuild_clean_books(spark, f"{tmp_path}/clean", str(tmp_path))
    assert (
        set(collect_sorted(again, "outcome")) == {"kept"}
        and stored("repaired_ids").isEmpty()
    )
    for table in schema.FACTS:
        assert stored(f"clean/{table.name}").dtypes == raw.table(table).dtypes
        assert_same_rows(stored(f"clean/{table.name}").collect(), once[table])


@pytest.mark.parametrize("bitmap_words", [repeats.BITMAP_WORDS, 1])
def test_sound_single_rows_are_kept_unshuffled_and_a_crowded_bitmap_changes_nothing(
    books, monkeypatch, bitmap_words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", bitmap_words)
    table = schema.HEADCOUNT
    sound = [{"employee_id": f"E{n}"} for n in range(300)]
    damaged = [
        {"employee_id": name, "region_id": code}
        for name, code in [("E99", "r10"), ("F", " R10"), ("G", None)]
    ]
    judged = cleaning.classify_rows(
        books(headcount=[*sound, *sound[:40], *damaged]), table
    )
    assert collect_sorted(cleaning.outcomes(judged, table), "outcome", "row_count") == [
        ("copy", 41),
        ("kept", 300),
        ("quarantined", 1),
        ("repaired", 1),
    ]
    clean = cleaning.get_clean_rows(judged, table)
    assert "Exchange hashpartitioning" not in get_physical_plan(clean)
    assert sorted(collect_sorted(clean, "employee_id")) == sorted(
        ["F", *(row["employee_id"] for row in sound)]
    )
    assert judged.filter("spellings IS NULL").count() >= (
        250 if bitmap_words > 1 else 50
    )
