"""Jobs over the stores: batch reads, Silver appends, Gold per batch, catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.operators.silver import to_silver
from ridecell.plans import sqlparts as q
from ridecell.plans.batch_job import StorePaths, apply_landed_batches, process_batch
from ridecell.session import shared_root, use_utc
from ridecell.sources import bronze as raw
from ridecell.sources.catalog import register_tables
from ridecell.sources.gold_store import GoldStore
from ridecell.sources.silver_store import read_silver
from ridecell.sources.tables import (
    BATCH_FILES,
    SUMMARY_STATE,
    TRIP_RECORDS,
    read_table,
    read_trip_records,
    table_path,
)


def first_batch_file(spark: SparkSession, tables: str) -> str:
    """Name of the batch file of the first raw row (the batch the single-batch jobs use)."""
    return read_trip_records(spark, tables).select("batch_file").first()[0]


def read_batch_file(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row of one batch file (that of the first raw row), and nothing else."""
    name = first_batch_file(spark, tables)
    return raw.read_batch(spark, table_path(tables, TRIP_RECORDS), name)


FIRST_BATCH = "(SELECT batch_file FROM trip_records LIMIT 1)"

READ_BATCH_FILE_SQL = f"SELECT {q.RAW_COLUMNS} FROM trip_records WHERE batch_file = {FIRST_BATCH}"


def count_bronze_files(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per landed batch file, however often it landed (0 for an empty file)."""
    return raw.count_rows_per_file(read_table(spark, tables, BATCH_FILES), read_trip_records(spark, tables))


BATCH_NAME_WHERE = "batch_file LIKE '%.parquet' AND batch_file NOT LIKE '.%' AND batch_file NOT LIKE '\\_%' ESCAPE '\\'"

COUNT_BRONZE_FILES_SQL = f"""
SELECT n.batch_file, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (SELECT DISTINCT batch_file FROM batch_files WHERE {BATCH_NAME_WHERE}) n
LEFT JOIN (SELECT batch_file, count(*) AS rows FROM trip_records GROUP BY 1) c USING (batch_file)"""


def _landing(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables, BATCH_FILES), read_trip_records(spark, tables)


def silver_append_all_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Append every landed batch's Silver rows once, replay the earliest, read Silver back."""
    landing_log, bronze = _landing(spark, tables)
    paths = StorePaths.fresh(spark, "silver_append_all_batches", table_path(tables, SUMMARY_STATE))
    order = raw.landing_order(landing_log)
    apply_landed_batches(spark, landing_log, bronze, paths, batches=order + order[:1])
    return read_silver(spark, paths.silver)


def applied_stores(spark: SparkSession, tables: str) -> StorePaths:
    """New stores with every landed batch applied to the stored summary."""
    landing_log, bronze = _landing(spark, tables)
    paths = StorePaths.fresh(spark, "silver", table_path(tables, SUMMARY_STATE))
    apply_landed_batches(spark, landing_log, bronze, paths)
    return paths


def silver_month_slice(spark: SparkSession, tables: str, year: int = 2009, month: int = 2) -> DataFrame:
    """One year-month of stored Silver; the filter prunes to that partition's folders."""
    paths = applied_stores(spark, tables)
    return read_silver(spark, paths.silver).where(
        (F.col("pickup_year") == year) & (F.col("pickup_month") == month)
    )


def silver_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows per (pickup_year, pickup_month), from Silver rows of all raw trips."""
    use_utc(spark)
    silver = to_silver(read_trip_records(spark, tables, balance=True))
    return silver.groupBy("pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("rows"))


SILVER_MONTH_SLICE_SQL = f"WITH {q.SILVER_CTE} SELECT {q.SILVER_SELECT} FROM silver WHERE pickup_year = 2009 AND pickup_month = 2"

SILVER_PARTITION_COUNTS_SQL = f"""
WITH {q.SILVER_CTE} SELECT pickup_year, pickup_month, count(*) AS rows FROM silver GROUP BY 1, 2"""

SILVER_APPEND_ALL_BATCHES_SQL = f"WITH {q.SILVER_CTE} SELECT {q.SILVER_SELECT} FROM silver"


def gold_from_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Process the first raw row's batch file against the stored summary; return the new Gold."""
    use_utc(spark)
    name = first_batch_file(spark, tables)
    paths = StorePaths.fresh(spark, "gold_from_batch", table_path(tables, SUMMARY_STATE))
    batch = raw.read_batch(spark, table_path(tables, TRIP_RECORDS), name)
    process_batch(spark, batch, paths, batch_id=name)
    return paths.gold_store(spark).read_gold()


def gold_after_all_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every landed batch in landing order to the stored summary; return the final Gold."""
    landing_log, bronze = _landing(spark, tables)
    paths = StorePaths.fresh(spark, "gold_after_all_batches", table_path(tables, SUMMARY_STATE))
    return apply_landed_batches(spark, landing_log, bronze, paths)


def gold_sql(batch_where: str) -> str:
    """Gold from the stored summary and the batches that the condition picks."""
    return f"""
WITH {q.SILVER_CTE}, {q.BATCH_UNITS_CTE}, {q.STATE_UNITS_CTE},
picked AS (SELECT * FROM batch_units WHERE {batch_where}),
{q.merged_cte('state', ['state_units', 'picked'])}
{q.gold_select('state')}"""


GOLD_FROM_BATCH_SQL = gold_sql(f"batch_file = {FIRST_BATCH}")
GOLD_AFTER_ALL_BATCHES_SQL = gold_sql("true")


def register_catalog_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all landed batches, then register Silver and Gold as catalog tables (twice: a no-op)."""
    paths = applied_stores(spark, tables)
    gold_path = GoldStore(spark, paths.gold).snapshot_path()
    database = f"ridecell_{uuid.uuid4().hex[:8]}"
    location = f"{shared_root(spark)}/ridecell/catalog/{database}.db"
    register_tables(spark, database, paths.silver, gold_path, location)
    return register_tables(spark, database, paths.silver, gold_path, location)


REGISTER_CATALOG_TABLES_SQL = f"""
WITH {q.SILVER_CTE}, {q.BATCH_UNITS_CTE}, {q.STATE_UNITS_CTE},
{q.merged_cte('state', ['state_units', 'batch_units'])}
SELECT 'silver_rides' AS table_name, (SELECT count(*) FROM silver) AS rows
UNION ALL SELECT 'gold_rides_summary', (SELECT count(*) FROM state)"""
