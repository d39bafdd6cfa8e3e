import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closeline import files, reports, workspace
from closeline.plans.publishing import export_extracts
from closeline.plans.typed_load import load_csv_delivery
from closeline.sources import schema
from closeline.sources.books import Books, MissingColumnsError
from closeline.sources.delivery import (
    IncompleteDeliveryError,
    load_delivery,
    read_csv,
    write_delivery,
)
from closeline.sources.extracts import UnexpectedFilesError, write_extract
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import assert_same_rows, collect_values, collect_sorted

# Synthetic strings that exercise CSV parser edge cases.
EDGE_CASE_TEXTS = [
    *[
        " padded ",
        " ",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'say ""twice""',
        ' "x" ',
        '",',
        ',"',
        "'",
        "#comment",
        "null",
    ],
    *[
        "back\\slash\\",
        '\\"',
        "\\N",
        "two\nlines",
        "\n",
        "cr\r",
        "\rcr",
        "crlf\r\nhere",
        "tab\t",
        "nul\0byte",
    ],
    *["Café 確認 🧾", "\ufeffmark", "long " * 5000],
]

DEPARTMENT_HEADER = (
    "department_id,department_name,function_group,cost_center,budget_owner\n"
)
REGION_HEADER = (
    "region_id,region_name,primary_hub,country,currency,salary_index,revenue_weight\n"
)
SMALL_TABLES = [schema.DEPARTMENTS, schema.REGIONS]


def write_small_delivery(
    delivery_dir: Path,
    regions_csv: str,
    department_id: str = "D1",
    region_rows: int = 1,
) -> str:
    delivery_dir.mkdir()
    (delivery_dir / "dim_department.csv").write_text(
        f"{DEPARTMENT_HEADER}{department_id},a,b,c,d\n"
    )
    (delivery_dir / "dim_region.csv").write_text(regions_csv)
    (delivery_dir / "manifest.json").write_text(
        json.dumps({"row_counts": {"dim_department": 1, "dim_region": region_rows}})
    )
    return str(delivery_dir)


def test_round_trip_preserves_values_except_empty_strings(spark, books, tmp_path):
    tables = generate_edge_case_rows(seed=2)
    tables["ledger"] += [
        {"entry_id": 2**63 - 1 - n, "memo": text, "customer_id": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables["invoices"] += [{"invoice_id": text} for text in EDGE_CASE_TEXTS]
    original = books(**tables)
    write_delivery(original, str(tmp_path / "delivery"))
    totals_df = load_csv_delivery(
        spark, str(tmp_path / "delivery"), str(tmp_path / "loaded")
    )

    loaded = Books.open(spark, str(tmp_path / "loaded"))
    for table in schema.TABLES:
        expected = [
            [None if value == "" else value for value in row]
            for row in original.table(table).collect()
        ]
        assert_same_rows(loaded.table(table).collect(), expected)

    ledger = loaded.ledger.collect()
    column_totals = {
        row.column_name: row[2:]
        for row in totals_df.filter("table_name = 'fact_gl_actuals'").collect()
    }
    memos = [row.memo for row in ledger if row.memo is not None]
    assert column_totals["memo"] == (
        len(ledger),
        len(ledger) - len(memos),
        sum(map(len, memos)),
    )
    assert column_totals["entry_id"] == (
        len(ledger),
        0,
        sum(row.entry_id for row in ledger),
    )
    assert column_totals["posted_at"][2] == sum(
        row.posted_at.toordinal() - 719163 for row in ledger
    )
    assert column_totals["amount_usd"][2] == sum(row.amount_usd or 0 for row in ledger)


@pytest.mark.parametrize(("row_count", "width"), [(500, 10), (2000, 10), (200, 2000)])
def test_file_size_stays_bounded_as_row_count_or_width_grows(
    spark, books, tmp_path, monkeypatch, row_count, width
):
    monkeypatch.setattr(workspace, "MAX_FILE_BYTES", 20_000)
    original = books(
        ledger=[{"entry_id": n, "memo": "m" * width} for n in range(row_count)]
    )
    write_delivery(original, f"{tmp_path}/delivery", [schema.LEDGER])
    assert max(part.stat().st_size for part in tmp_path.rglob("part-*.csv")) < 25_000
    loaded = load_delivery(
        spark, f"{tmp_path}/delivery", f"{tmp_path}/loaded", [schema.LEDGER]
    )
    assert collect_sorted(loaded.ledger) == collect_sorted(original.ledger)


def test_reads_external_csv_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "regions.csv"
    path.write_bytes(
        f'\ufeff{REGION_HEADER}R1,"North, East","",,USD,1.05,1\n'.replace(
            "\n", "\r\n"
        ).encode()
    )
    assert collect_values(read_csv(spark, str(path), schema.REGIONS)) == [
        ("R1", "North, East", None, None, "USD", 1.05, 1)
    ]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("regions", "error"),
    [
        (
            REGION_HEADER.replace("country,currency", "currency,country")
            + "R1,a,b,c,d,1,1\n",
            "header",
        ),
        (REGION_HEADER + "R1,a,b,c,d,one,1\n", "salary_index does not fit"),
        (REGION_HEADER + "R1,a,b,c,d,1\n", "MALFORMED"),
        (REGION_HEADER + "R1,a,b,c,d,1,1,1\n", "MALFORMED"),
        (REGION_HEADER + "R1,a,b,c,d,1,0.12345\n", "revenue_weight does not fit"),
    ],
    ids=[
        "swapped header",
        "not a number",
        "too few fields",
        "too many fields",
        "too many decimal places",
    ],
)
def test_load_rejects_malformed_file(spark, tmp_path, regions, error):
    with pytest.raises(Exception, match=error):
        load_delivery(
            spark,
            write_small_delivery(tmp_path / "in", regions),
            str(tmp_path / "out"),
            SMALL_TABLES,
        )


# These fields are intentionally malformed.
@pytest.mark.parametrize(
    ("kind", "field"),
    [
        *[
            (schema.AMOUNT, field)
            for field in ("12,50", "1.000000001", "1e3", ".", "1\n", "9" * 17)
        ],
        *[(schema.DATE, field) for field in ("2026", "2026-06-01 junk", "2026-02-30")],
        *[
            (schema.TIMESTAMP, field)
            for field in ("2026-06-01T12:00:00+02:00", "2026-06-01 12:00:00.0000001")
        ],
        *[("int", field) for field in ("1.5", " 1", "3000000000")],
    ],
)
def test_strict_type_parsing_rejects_malformed_field(spark, tmp_path, kind, field):
    (tmp_path / "one.csv").write_text(f'value\n"{field}"\n')
    with pytest.raises(Exception, match="one.value does not fit"):
        read_csv(
            spark, f"{tmp_path}/one.csv", schema.Table("one", (), {"value": kind})
        ).collect()


def test_missing_source_column_raises_instead_of_passing_control(spark, source):
    source_dir = source(subscriptions=[{"ending_mrr_usd": -5}])
    path = f"{source_dir}/fact_subscription_mrr.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns({"ending_mrr_usd": "closing_mrr_usd"}), path
    )
    with pytest.raises(
        MissingColumnsError, match="fact_subscription_mrr lacks ending_mrr_usd"
    ):
        reports.control_no_negative_mrr(spark, source_dir)


def test_books_partitioned_by_month_preserve_column_order(spark, books, tmp_path):
    original_df = books(headcount=[{"fte": 2}, {"month_start": "2026-05-01"}]).headcount
    source_dir = f"{tmp_path}/by month"
    original_df.write.partitionBy("month_start").parquet(
        f"{source_dir}/fact_headcount_monthly.parquet"
    )
    assert reports.range_headcount_fte(spark, source_dir).columns == list(
        schema.HEADCOUNT.columns
    )
    write_delivery(
        Books.open(spark, source_dir), f"{tmp_path}/delivery", [schema.HEADCOUNT]
    )
    loaded = load_delivery(
        spark, f"{tmp_path}/delivery", f"{tmp_path}/loaded", [schema.HEADCOUNT]
    )
    assert collect_sorted(loaded.headcount) == collect_sorted(original_df)


def test_only_complete_delivery_replaces_previous_load(spark, tmp_path):
    regions_csv = REGION_HEADER + "R1,a,b,c,d,1,1\n"
    output_dir = str(tmp_path / "out")
    load_delivery(
        spark,
        write_small_delivery(tmp_path / "first", regions_csv),
        output_dir,
        SMALL_TABLES,
    )
    with pytest.raises(IncompleteDeliveryError, match="dim_region has 1 rows"):
        load_delivery(
            spark,
            write_small_delivery(tmp_path / "short", regions_csv, "D2", region_rows=2),
            output_dir,
            SMALL_TABLES,
        )
    assert collect_values(
        Books.open(spark, output_dir).departments, "department_id"
    ) == ["D1"]
    reloaded = load_delivery(
        spark,
        write_small_delivery(tmp_path / "third", regions_csv, "D3"),
        output_dir,
        SMALL_TABLES,
    )
    assert collect_values(reloaded.departments, "department_id") == ["D3"]


def read_csv_rows(directory: Path) -> list[dict]:
    """Read the rows of every CSV file under the directory, as a consumer with only the path would."""
    part_files = sorted(directory.rglob("*.csv"))
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    ]


def test_smaller_extract_removes_stale_rows_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not an extract")
    write_extract(spark.range(9, numPartitions=3), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        write_extract(
            spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
            str(tmp_path),
        )
    assert len(read_csv_rows(tmp_path)) == 9
    assert collect_values(
        write_extract(spark.range(1, numPartitions=1), str(tmp_path))
    ) == [0]
    assert (
        read_csv_rows(tmp_path) == [{"id": "0"}]
        and (tmp_path / "notes.txt").read_text() == "not an extract"
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_extract_rejects_directory_with_part_files_from_another_export(
    spark, tmp_path, compression
):
    df = spark.range(9, numPartitions=2)
    output_dir = tmp_path / "extract"
    df.write.csv(str(output_dir), header=True, compression=compression)
    original_files = {path: path.read_bytes() for path in output_dir.iterdir()}
    with pytest.raises(UnexpectedFilesError, match="part-00000-"):
        write_extract(df, str(output_dir))
    assert {path: path.read_bytes() for path in output_dir.iterdir()} == original_files


def test_extracts_remain_plain_csv_at_stable_path_after_interrupted_export(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    customer_name = ' Smith, "Jones" \\ Café '
    source_dir = source(
        customers=[{"customer_name": customer_name}],
        invoices=[{"outstanding_usd": "12000000000.5"}],
    )
    export_extracts(spark, source_dir, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "put_in_place", raise_interrupted)
        export_extracts(spark, source_dir, str(tmp_path))
    assert len(read_csv_rows(tmp_path / "quality_checks")) == 9
    assert ("ar_aging", 16, 1, 12000000000.5) in collect_sorted(
        export_extracts(spark, source_dir, str(tmp_path))
    )
    assert len(read_csv_rows(tmp_path / "quality_checks")) == 9

    (row,) = read_csv_rows(tmp_path / "ar_aging")
    assert list(row) == reports.ar_aging(spark, source_dir).columns
    assert [
        row[column]
        for column in ("customer_name", "outstanding_usd", "as_of_date", "due_date")
    ] == [
        customer_name,
        "12000000000.50",
        "2026-06-30",
        "",
    ]
