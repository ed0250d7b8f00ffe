"""Commit records of a summary table, folded into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT = (
    "version long, snapshot string, commits long, applied_batches array<string>, withdrawn_batches array<string>"
)


def folded_commits(commits: DataFrame, checkpoint: DataFrame | None = None) -> DataFrame:
    """One row that stands for all commits: the latest version, its snapshot, and what was applied.

    ``commits`` has version, snapshot, batch_files and perhaps withdrawn (names
    taken back out).  Rows of equal version are copies of one commit.  With the
    ``checkpoint`` of earlier commits, only commits after it are read, and the row is
    the same as from all commits at once.  Versions decide, not times or row order.

    applied_batches holds each name that is applied, ascending; withdrawn_batches
    a name for each time it was withdrawn.  Without any commit there is no row.
    """
    if "withdrawn" not in commits.columns:
        commits = commits.withColumn("withdrawn", F.lit(None).cast("array<string>"))
    commits = commits.select("version", "snapshot", "batch_files", "withdrawn")
    one = F.lit(1).cast("long")
    if checkpoint is not None:
        after = F.coalesce(checkpoint.agg(F.max("version")).scalar(), F.lit(-(2**63)))
        commits = commits.where(F.col("version") > after)
    named = lambda rows, column, applied: rows.select("version", F.explode(column).alias("name"), F.lit(applied).alias("applied"))
    events = named(commits, "batch_files", True).union(named(commits, "withdrawn", False)).where("name IS NOT NULL").distinct()
    heads = commits.groupBy("version").agg(F.max("snapshot").alias("snapshot")).withColumn("commits", one)
    if checkpoint is not None:
        events = events.union(named(checkpoint, "applied_batches", True)).union(named(checkpoint, "withdrawn_batches", False))
        heads = heads.union(checkpoint.select("version", "snapshot", "commits"))
    # a checkpoint lists a name as withdrawn even if it was applied again, so applied wins within a version
    states = events.groupBy("name").agg(
        F.max(F.struct("version", "applied"))["applied"].alias("applied"), F.count_if(~F.col("applied")).alias("times")
    )
    lists = states.agg(
        F.struct(
            F.array_sort(F.collect_list(F.when(F.col("applied"), F.col("name")))).alias("applied_batches"),
            F.array_sort(F.flatten(F.collect_list(F.array_repeat("name", F.col("times").cast("int"))))).alias("withdrawn_batches"),
        )
    )
    head = heads.agg(F.max("version").alias("version"), F.max_by("snapshot", "version").alias("snapshot"), F.sum("commits").alias("commits"))
    return head.where("version IS NOT NULL").withColumn("lists", lists.scalar()).select("version", "snapshot", "commits", "lists.*")
