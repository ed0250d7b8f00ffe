"""Upkeep of the stores: taking a batch back, merging small files, folding commit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.operators import gold
from ridecell.operators.commits import CHECKPOINT, folded_commits
from ridecell.plans.batch_job import StorePaths
from ridecell.plans.storage import applied_stores, gold_sql
from ridecell.schemas import BATCH_ID, GOLD_KEY
from ridecell.session import run_folder, use_utc
from ridecell.sources import silver_store
from ridecell.sources.gold_store import read_state
from ridecell.sources.tables import GOLD_COMMITS, read_table, read_trip_records


def withdraw(spark: SparkSession, paths: StorePaths, batch_id: str) -> int | None:
    """Take one applied batch out of Gold and Silver; returns the new Gold version, or None.

    Gold is additive, so the batch's own totals are subtracted, which reads only
    its Silver rows.  Only where a total comes to 0 are the other batches' trips
    of that cell and hour looked at, to tell 0 from no value at all.

    Gold is committed first; the old version stays readable until then.  After a
    stop in between, withdrawing again completes the job.  A batch that isn't
    applied changes nothing.  A withdrawn batch can be applied again.
    """
    use_utc(spark)
    store, version = paths.gold_store(spark), None
    applied, withdrawals = store.history(batch_id)
    if applied:
        silver = silver_store.read_silver(spark, paths.silver, with_batch_id=True)
        own = F.col(BATCH_ID) == silver_store.stored_id(batch_id, withdrawals)
        state = gold.merge_units(gold.state_units(store.read_state()))
        left = gold.without_units(state, gold.batch_units(silver.where(own))).persist()
        try:
            unsure = left.where("unsure").select(*GOLD_KEY)
            units = left.drop("unsure")
            if unsure.head(1):
                first = gold.state_units(read_state(spark, paths.initial_state))
                others = gold.merge_units(first, gold.batch_units(silver.where(~own))).join(unsure, GOLD_KEY, "left_semi")
                units = left.where("NOT unsure").drop("unsure").unionByName(others)
            version = store.publish(gold.gold_from_units(units), [], withdrawn=[batch_id])
        finally:
            left.unpersist()
        withdrawals += 1
    for number in range(withdrawals):
        silver_store.hide_batch(spark, paths.silver, silver_store.stored_id(batch_id, number))
    return version


def compact_silver(spark: SparkSession, paths: StorePaths, target: int = 128 << 20) -> None:
    """Merge the small files that applied batches left in each Silver month.

    Batches whose Gold commit is still missing are left out, since they will be
    written again.  Later replays are recognised by Gold and add nothing.
    """
    applied = paths.gold_store(spark).applied_batches()
    stored = silver_store.read_silver(spark, paths.silver, with_batch_id=True).select(BATCH_ID).distinct()
    plain = F.regexp_replace(BATCH_ID, r"#\d+$", "")
    finished = stored.select(F.col(BATCH_ID).alias("stored"), plain.alias("batch")).join(applied, "batch").select(F.col("stored").alias("batch"))
    silver_store.merge_files(spark, paths.silver, finished, target)


def first_batch(spark: SparkSession, tables: str) -> str | None:
    """The smallest batch file name among the raw trips."""
    return read_trip_records(spark, tables).agg(F.min("batch_file")).first()[0]


def withdraw_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Gold after all landed batches were applied and the first one by name was taken back."""
    paths = applied_stores(spark, tables)
    withdraw(spark, paths, first_batch(spark, tables))
    return paths.gold_store(spark).read_gold()


WITHDRAW_BATCH_SQL = gold_sql("batch_file <> (SELECT min(batch_file) FROM trip_records)")


def compact_silver_files(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and data files of every Silver month, before and after merging what the batches left."""
    paths = applied_stores(spark, tables)
    count = lambda: {(m.year, m.month): m.files for m in silver_store.silver_months(spark, paths.silver)}
    before = count()
    compact_silver(spark, paths)
    after = count()
    schema = "pickup_year int, pickup_month int, files_before long, files_after long"
    files = spark.createDataFrame([(*month, n, after[month]) for month, n in before.items()], schema)
    month = ["pickup_year", "pickup_month"]
    rows = silver_store.read_silver(spark, paths.silver).groupBy(*month).agg(F.count("*").alias("rows"))
    return rows.join(files, month).select(*month, "rows", "files_before", "files_after")


def gold_commit_log_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """All commit records of a summary table as one checkpoint.

    As in regular upkeep, the later half is folded into the checkpoint of the earlier one.
    """
    commits = read_table(spark, tables, GOLD_COMMITS)
    low, high = commits.agg(F.min("version"), F.max("version")).first()
    folder = run_folder(spark, "commit-log")
    middle = 0 if low is None else (low + high) // 2

    def checkpoint(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(CHECKPOINT).parquet(f"{folder}/{name}")

    earlier = checkpoint(folded_commits(commits.where(F.col("version") <= middle)), "earlier")
    latest = checkpoint(folded_commits(commits, earlier), "latest")
    return latest.select("version", "snapshot", "commits", "applied_batches")


GOLD_COMMIT_LOG_COMPACTION_SQL = """
WITH commits AS (SELECT DISTINCT version, snapshot FROM gold_commits),
names AS (SELECT DISTINCT unnest(batch_files) AS name FROM gold_commits)
SELECT max(version) AS version, max_by(snapshot, version) AS snapshot, count(*) AS commits,
  coalesce((SELECT list(name ORDER BY name) FROM names WHERE name IS NOT NULL), []) AS applied_batches
FROM commits HAVING count(*) > 0"""
