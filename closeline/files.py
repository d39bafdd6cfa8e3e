"""Lightweight metadata operations on any file system that Spark can read: HDFS, object stores or local disk."""

import json
import re
import uuid
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """File count, total size and modification time of a path."""

    files: int
    bytes: int
    modified_ms: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def remove(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def put_in_place(spark: SparkSession, new_file: str, path: str) -> None:
    """Rename `new_file` to `path`, overwriting it. Atomic if the file system supports it."""
    (_, source), (fs, target) = _resolve_path(spark, new_file), _resolve_path(
        spark, path
    )
    context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context.rename(fs.makeQualified(source), fs.makeQualified(target), options)


def parquet_columns(spark: SparkSession, file_uri: str) -> set[str]:
    """Return a Parquet file's lowercased column names, including partition columns. Reads only the footer."""
    _, hadoop_path = _resolve_path(spark, unquote(file_uri))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
        .toString()
    )
    file_columns = re.findall(
        r"^  (?:optional|required) \S+ (\w+)(?: \(| =|;)", schema, re.MULTILINE
    )
    return {name.lower() for name in [*file_columns, *re.findall(r"/(\w+)=", file_uri)]}


def get_path_stats(spark: SparkSession, path: str) -> PathStats:
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_ms = fs.getFileStatus(hadoop_path).getModificationTime()
    return PathStats(summary.getFileCount(), summary.getLength(), modified_ms)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    create_text(spark, path, json.dumps(content, indent=1))


def create_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a text file atomically. If it already exists, leave it unchanged and raise `FileExistsError`."""
    folder, name = path.rsplit("/", 1)
    fs, target = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(path)
