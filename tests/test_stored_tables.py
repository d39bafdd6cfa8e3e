from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from closeline import files
from closeline.functions.frames import create_literal_df
from closeline.sources.stored import StoredTable
from closeline.workspace import (
    discard_materialized,
    materialize,
    generate_temp_path,
    get_shared_folder,
)
from tests.comparing import collect_sorted


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "part string, amount int")


def test_read_returns_isolated_snapshot_of_latest_commit(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "t")).replace(
        rows(("a", 1)), progress="first"
    )
    snapshot_df = table.read()
    table.replace(rows(("b", 2)), progress="second").append(
        rows(("c", 3)), progress="third"
    )
    assert collect_sorted(snapshot_df) == [("a", 1)]
    assert collect_sorted(table.read()) == [("b", 2), ("c", 3)]
    assert table.progress() == "third"


def test_finds_latest_of_many_commits(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    staged = table.stage(rows(("a", 1)))
    for step in range(1, 19):
        table.commit(replace(staged, progress=step))
        assert table.progress() == step


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "t")).replace(rows(("a", 1)))
    range_df = spark.range(0, 8, numPartitions=4)
    failing_df = range_df.selectExpr(
        "IF(id = 7, raise_error('lost'), 'b') AS part", "1 AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path, rows):
    special_partition = "FY26 / a=b 100% [draft] {x}* é"
    table = StoredTable(spark, str(tmp_path / "t"), partition_by="part")
    table.replace_partitions(rows(("007", 1), (special_partition, 2), ("gone", 3)))
    original_locations = set(table.locations())
    table.replace_partitions(rows((special_partition, 20), ("new", 4)), also=["gone"])
    assert collect_sorted(table.read()) == [
        ("007", 1),
        (special_partition, 20),
        ("new", 4),
    ]
    assert [
        Path(location).name for location in original_locations & set(table.locations())
    ] == ["part=007"]
    assert collect_sorted(*table.so_far(touched_by=rows((special_partition, 0)))) == [
        (special_partition, 20)
    ]


def test_replace_deletes_nothing_and_superseded_directories_are_listed(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, str(tmp_path)).replace(rows(("a", 1)))
    original_locations = table.locations()
    table.replace(rows(("b", 2)))
    assert table.superseded() == original_locations
    assert Path(original_locations[0]).exists() and (tmp_path / "notes.txt").exists()


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "t")).read()


def test_commit_record_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "record.json")
    files.create_json(spark, path, {"writer": 1})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {"writer": 2})
    assert files.read_json(spark, path) == {"writer": 1}


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_discard_materialized_removes_only_intermediate_results(spark, rows):
    output_table = StoredTable(spark, generate_temp_path(spark, "output")).replace(
        rows(("a", 1))
    )
    (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    discard_materialized(spark)
    assert not files.exists(spark, file)
    assert collect_sorted(output_table.read()) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)
