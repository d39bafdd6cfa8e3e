"""CSV exports at fixed paths, for dashboards and other tools that do not use this library."""

import re
import uuid

from pyspark.sql import DataFrame

from closeline import files
from closeline.sources.delivery import CSV_OPTIONS
from closeline.workspace import run_concurrently

PART_FILE_TEMPLATE = "part-{:05d}.csv"
PART_FILE_PATTERN = r"part-\d{5,}\.csv"

# Files that a reader would load as extract data: any CSV or Spark part file, including compressed ones.
DATA_FILE_PATTERN = r"(?i)part-.*|.*\.csv(\.\w+)?"


class UnexpectedFilesError(FileExistsError):
    """Raised when an extract folder contains data files that this library did not write."""


def write_extract(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with `df` as CSV files with headers (`part-00000.csv`, ...) and read them back.

    The data is first written in full to a hidden staging folder, so a failure there leaves the extract intact.
    Each staged part then replaces the part with the same number. No path in `folder` is deleted: stale parts
    are truncated to their header. Parts are replaced individually, so interrupting this step can leave a
    multi-part extract with a mix of old and new data until the next export.

    Data files from other writers would be read along with the extract and duplicate its rows. They are not
    safe to overwrite, so `UnexpectedFilesError` is raised before anything is written.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/.pending-{uuid.uuid4().hex}"
    existing_files = {
        name
        for name in files.list_dir(spark, folder)
        if re.fullmatch(DATA_FILE_PATTERN, name)
    }
    if unexpected := sorted(
        name for name in existing_files if not re.fullmatch(PART_FILE_PATTERN, name)
    ):
        raise UnexpectedFilesError(
            f"{folder} holds {unexpected[0]}, which is not part of an extract; move it or export elsewhere"
        )
    try:
        df.write.options(**CSV_OPTIONS).csv(staging_dir)
        parts = {
            PART_FILE_TEMPLATE.format(index): name
            for index, name in enumerate(files.list_dir(spark, staging_dir))
        }
        for name in existing_files - parts.keys():
            files.create_text(
                spark, f"{staging_dir}/{name}", ",".join(df.columns) + "\n"
            )
            parts[name] = name
        moves = [
            (f"{staging_dir}/{staged_name}", f"{folder}/{name}")
            for name, staged_name in parts.items()
        ]
        run_concurrently(spark, lambda move: files.put_in_place(spark, *move), moves)
    finally:
        files.remove(spark, staging_dir)
    return (
        spark.read.schema(df.schema)
        .options(**CSV_OPTIONS, pathGlobFilter="part-*.csv")
        .csv(folder)
    )
