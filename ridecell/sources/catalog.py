"""External catalog tables over the Silver and Gold folders, for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.schemas import BATCH_ID, GOLD_SCHEMA, SILVER_PARTITIONS, SILVER_STORED_SCHEMA
from ridecell.sources.silver_store import hidden_batches, silver_months

SILVER_TABLE = "silver_rides"
GOLD_TABLE = "gold_rides_summary"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE FORMATTED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0].data_type if rows else None


def _same_place(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")

    return a is not None and norm(a) == norm(b)


def register_tables(
    spark: SparkSession, database: str, silver_root: str, gold_path: str, database_location: str | None = None
) -> DataFrame:
    """Create (only if absent) a database and the external tables ``silver_rides`` and ``gold_rides_summary``.

    Only columns that are actually written are declared; Silver is
    partitioned like its folders (year, month, batch id).  An existing table
    is re-pointed when its folder moved (Gold moves with every committed
    snapshot), and newly written Silver partitions are made visible.  Running
    the registration again changes nothing.  Returns one row per table with
    its row count read through the catalog.
    """
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    silver = f"`{database}`.`{SILVER_TABLE}`"
    gold = f"`{database}`.`{GOLD_TABLE}`"
    parts = ", ".join(SILVER_PARTITIONS + [BATCH_ID])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {silver} ({_columns(SILVER_STORED_SCHEMA)}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{silver_root}'"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {gold} ({_columns(GOLD_SCHEMA)}) USING parquet LOCATION '{gold_path}'")
    for table, path in ((silver, silver_root), (gold, gold_path)):
        if not _same_place(_location(spark, table), path):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {silver} RECOVER PARTITIONS")
    withdrawn = hidden_batches(spark, silver_root)
    if withdrawn:  # the table forgets them; the files stay
        months = [(m.year, m.month) for m in silver_months(spark, silver_root)]
        gone = [f"PARTITION (pickup_year={y}, pickup_month={m}, {BATCH_ID}='{x}')" for y, m in months for x in withdrawn]
        spark.sql(f"ALTER TABLE {silver} DROP IF EXISTS {', '.join(gone)}")
    spark.sql(f"REFRESH TABLE {silver}")
    spark.sql(f"REFRESH TABLE {gold}")
    counts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for t, name in ((silver, SILVER_TABLE), (gold, GOLD_TABLE))
    ]
    return counts[0].unionByName(counts[1])
