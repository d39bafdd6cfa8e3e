from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from closeline import files
from closeline.sources.books import MissingColumnsError, read_table
from closeline.sources.footers import DRIVER_SCAN_MAX_FILES
from closeline.sources.schema import HEADCOUNT
from tests.sample_books import write_table

DISTRIBUTED_SCAN_FILE_COUNT = 2 * DRIVER_SCAN_MAX_FILES


def write_parts(directory: Path, count: int) -> list[Path]:
    part_files = [directory / f"part-{index:03}.parquet" for index in range(count)]
    for part_file in part_files:
        write_table(part_file, HEADCOUNT, [{}])
    return part_files


def rename_column(part_file: Path, old_name: str, new_name: str) -> None:
    pq.write_table(
        pq.ParquetFile(part_file).read().rename_columns({old_name: new_name}), part_file
    )


@pytest.mark.parametrize("count", [3, DISTRIBUTED_SCAN_FILE_COUNT])
def test_raises_when_only_middle_file_is_missing_column(spark, tmp_path, count):
    write_parts(tmp_path, count)
    input_files = read_table(spark, str(tmp_path), HEADCOUNT).inputFiles()
    middle_file = Path(unquote(urlparse(input_files[count // 2]).path))
    rename_column(middle_file, "fte", "etf")
    with pytest.raises(
        MissingColumnsError,
        match=f"fact_headcount_monthly lacks fte in .*{middle_file.name}",
    ):
        read_table(spark, str(tmp_path), HEADCOUNT)


def test_executor_schema_validation_accepts_partition_columns_and_uppercase_names(
    spark, tmp_path, monkeypatch
):
    for part_file in write_parts(
        tmp_path / "by month" / "month_start=2026-06-01", DISTRIBUTED_SCAN_FILE_COUNT
    ):
        pq.write_table(
            pq.ParquetFile(part_file).read().drop_columns("month_start"), part_file
        )
        rename_column(part_file, "fte", "FTE")
    monkeypatch.setattr(
        files,
        "parquet_columns",
        lambda *_: pytest.fail("a footer was read outside the executors"),
    )
    assert (
        read_table(spark, f"{tmp_path}/by month", HEADCOUNT).filter("fte = 1").count()
        == DISTRIBUTED_SCAN_FILE_COUNT
    )


def test_validates_schema_of_files_readable_only_by_spark(spark, tmp_path):
    part_files = write_parts(tmp_path, DISTRIBUTED_SCAN_FILE_COUNT)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.footers.link./staff", tmp_path.as_uri()
    )
    assert (
        len(read_table(spark, "viewfs://footers/staff", HEADCOUNT).inputFiles())
        == DISTRIBUTED_SCAN_FILE_COUNT
    )
    rename_column(part_files[7], "fte", "etf")
    with pytest.raises(
        MissingColumnsError, match=f"lacks fte in viewfs:.*{part_files[7].name}"
    ):
        read_table(spark, "viewfs://footers/staff", HEADCOUNT)
