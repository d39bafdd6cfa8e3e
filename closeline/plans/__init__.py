"""Jobs that write their results to storage.

Each job takes a Spark session, a source directory and an optional output directory, which defaults
to a new directory under `spark.checkpoint.dir`. Any job can be safely interrupted and rerun: outputs
are `StoredTable`s, which commit atomically.
"""
