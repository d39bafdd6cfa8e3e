"""Output tables with atomic commits on plain Parquet or CSV.

Spark writes each result to a new folder. A versioned commit file, created last, lists the
folders that make up the table and records the writer's progress marker:

    <table>/write=<id>/[month_start=2026-06-01/]part-...
    <table>/_commits/00000007.json

If a job is interrupted, the previous commit remains current. Nothing is ever deleted or
overwritten, so earlier versions remain as an audit trail. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closeline import files


@dataclass(frozen=True)
class Snapshot:
    """A table version: its leaf folders, schema, file format, read options and the writer's progress marker."""

    folders: list[str]
    schema: dict[str, Any]
    file_format: str
    options: Mapping[str, str]
    progress: Any = None

    def with_folders(self, folders: Iterable[str]) -> Snapshot:
        return dataclasses.replace(self, folders=list(folders))


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path`. The other fields configure writes; reads need only the path."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None before the first commit."""
        version = self._last_commit()
        return (
            Snapshot(**files.read_json(self.spark, self._commit_path(version)))
            if version
            else None
        )

    def progress(self, default: Any = None) -> Any:
        """Return the progress marker of the latest commit, or `default` if there is none."""
        snapshot = self.current()
        return (
            default
            if snapshot is None or snapshot.progress is None
            else snapshot.progress
        )

    def locations(self, snapshot: Snapshot | None = None) -> list[str]:
        """Return the paths of the data folders, for tools that read the files directly."""
        return [
            f"{self.path}/{folder}"
            for folder in (snapshot or self._committed()).folders
        ]

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read `snapshot`, by default the current one. Later commits do not affect the result."""
        snapshot = snapshot or self._committed()
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.format(snapshot.file_format).options(
            **snapshot.options, basePath=self.path
        )
        read_schema = StructType(list(schema)).add("write", "string")
        return (
            reader.schema(read_schema)
            .load(self.locations(snapshot))
            .selectExpr(*schema.names)
        )

    def stage(self, df: DataFrame, progress: Any = None) -> Snapshot:
        """Write `df` without making it visible to readers, so that it can be validated before `commit`."""
        folder = f"write={uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if self.partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        else:
            writer = df.write
        writer.format(self.file_format).options(**self.options).save(target)
        leaf_folders = (
            [f"{folder}/{name}" for name in files.list_dir(self.spark, target)]
            if self.partition_by
            else [folder]
        )
        return Snapshot(
            leaf_folders,
            df.schema.jsonValue(),
            self.file_format,
            dict(self.options),
            progress,
        )

    def commit(self, snapshot: Snapshot) -> None:
        """Commit `snapshot` as the table's current version."""
        files.create_json(
            self.spark, self._commit_path(self._last_commit() + 1), asdict(snapshot)
        )

    def commit_after(self, staged: Snapshot) -> None:
        """Commit a staged snapshot as an append to the existing data."""
        self.commit(staged.with_folders(self._folders() + staged.folders))

    def replace(self, df: DataFrame, progress: Any = None) -> StoredTable:
        """Replace the table's contents with `df`."""
        self.commit(self.stage(df, progress))
        return self

    def append(self, df: DataFrame, progress: Any = None) -> StoredTable:
        """Append `df` to the table."""
        self.commit_after(self.stage(df, progress))
        return self

    def replace_partitions(
        self, df: DataFrame, progress: Any = None, also: Iterable[Any] = ()
    ) -> StoredTable:
        """Replace the partitions present in `df` or listed in `also`. Other partitions keep their existing files."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        staged = self.stage(df, progress)
        replaced_partitions = {
            *map(_parse_partition_value, staged.folders),
            *map(str, also),
        }
        retained_folders = [
            folder
            for folder in self._folders()
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        self.commit(staged.with_folders(retained_folders + staged.folders))
        return self

    def so_far(self, touched_by: DataFrame | None = None) -> list[DataFrame]:
        """Return the existing data in a list to union with new rows. The list is empty before the first commit.

        If `touched_by` is given, only the partitions present in that DataFrame are read.
        """
        snapshot = self.current()
        if snapshot and touched_by is not None:
            partitions = {
                str(value)
                for (value,) in touched_by.select(self.partition_by)
                .distinct()
                .collect()
            }
            snapshot = snapshot.with_folders(
                folder
                for folder in snapshot.folders
                if _parse_partition_value(folder) in partitions
            )
        return [self.read(snapshot)] if snapshot else []

    def superseded(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, for cleanup by a retention policy."""
        active_writes = {folder.split("/")[0] for folder in self._folders()}
        writes = (
            name
            for name in files.list_dir(self.spark, self.path)
            if name.startswith("write=")
        )
        return [f"{self.path}/{name}" for name in writes if name not in active_writes]

    def _last_commit(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so exponential search avoids listing a long log."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _committed(self) -> Snapshot:
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return snapshot

    def _folders(self) -> list[str]:
        snapshot = self.current()
        return snapshot.folders if snapshot else []


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rsplit("=", 1)[1])
