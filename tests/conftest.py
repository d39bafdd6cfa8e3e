import itertools
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from closeline.session import build_session
from closeline.sources.books import Books
from closeline.sources.stored import StoredTable
from tests.sample_books import write_books


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that simulates large data by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def source(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows as source tables in a new directory."""
    return lambda **tables: write_books(tmp_path_factory.mktemp("books"), **tables)


@pytest.fixture
def books(spark, source) -> Callable[..., Books]:
    """Return a factory that creates a `Books` instance from the given rows."""
    return lambda **tables: Books.open(spark, source(**tables))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_spark(request, spark, shuffling_spark) -> SparkSession:
    """Run a test against both the small-table (broadcast) and large-table (shuffle) code paths."""
    return spark if request.param == "broadcast" else shuffling_spark


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[[str, int], None]:
    """Return a function that injects a one-time failure before a table's nth commit, after its files are written."""

    def inject_failure(table_name: str, nth: int = 1) -> None:
        original_commit = StoredTable.commit
        attempts = itertools.count(1)

        def commit_or_fail(table: StoredTable, snapshot) -> None:
            if table.path.endswith(f"/{table_name}") and next(attempts) == nth:
                raise InterruptedError("stopped by the test")
            original_commit(table, snapshot)

        monkeypatch.setattr(StoredTable, "commit", commit_or_fail)

    return inject_failure
