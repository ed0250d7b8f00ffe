"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, tables)`` where ``tables`` is a folder holding the
input datasets (``trip_records.parquet``, ``batch_files.parquet``,
``pending_trips.parquet``, ``summary_state.parquet``), and returns a DataFrame.
Jobs that write (Silver, Gold snapshots, models, extracts) write under a fresh
folder below the session's shared root (``spark.checkpoint.dir``).
"""
