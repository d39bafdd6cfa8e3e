import duckdb


def connect_duckdb_documents(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the sample text tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection
