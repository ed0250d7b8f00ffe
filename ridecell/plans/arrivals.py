"""The job over a second depot's files, which arrive byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecell.plans.batch_job import StorePaths
from ridecell.session import use_utc
from ridecell.sources.tables import INBOX_FILES, table_path
from ridecell.streaming.arrivals import apply_arrivals, read_verdicts


def quarantine_corrupt_file(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all delivered files to Silver and Gold; say of each whether it was readable, and its trips."""
    use_utc(spark)
    paths = StorePaths.fresh(spark, "arrivals")
    root = paths.silver.removesuffix("/silver")
    # as a pattern, since a stream takes a plain path for a folder and the table may be one file
    table = table_path(tables, INBOX_FILES).removesuffix("parquet") + "{parquet}"
    files = spark.readStream.schema("file_id bigint, path string, content binary").parquet(table)
    apply_arrivals(files, paths, f"{root}/files", f"{root}/checkpoint").awaitTermination()
    verdicts = read_verdicts(spark, f"{root}/files")
    return verdicts.selectExpr("CAST(file_id AS BIGINT) AS file_id", "path", "quarantined", "rows", "error")
