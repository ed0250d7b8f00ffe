"""The partitioned Silver table.

Layout: ``pickup_year=Y/pickup_month=M/batch_id=B/part-*.parquet`` (Snappy).
Each batch writes with dynamic partition overwrite, so writing a batch again
replaces exactly the partitions of that batch id and never touches other
batches: a replay adds no rows, and a batch whose first attempt crashed half
way is repaired by the next attempt.  Year and month come back from the
directory names, so a filter on them prunes whole folders.

Nothing stored is ever changed in place.  A log beside the table says what readers
leave out::

    <root>_log/withdrawn/<batch id>   marker: the rows of this id don't count
    <root>_log/merged-<n>.json        which folders were merged, and into what
    <root>_merged/...                 merged files, laid out like the table

The merge record with the highest number holds everything, and is written in one
step: readers see the old files or the new ones.  Files that no reader uses any
more stay until someone removes them.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.schemas import BATCH_ID, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_STORED_SCHEMA
from ridecell.sources import fs


SOURCE_BATCH = "source_batch"
_MERGE = re.compile(r"^merged-(\d{9})\.json$")


def stored_id(batch_id: str, withdrawals: int = 0) -> str:
    """The id under which Silver keeps a batch: its own, or a new one after each withdrawal."""
    return f"{batch_id}#{withdrawals}" if withdrawals else batch_id


def append_silver(silver: DataFrame, root: str, batch_id: str | Column) -> None:
    """Add one batch's Silver rows under ``batch_id``; re-running replaces them.

    ``batch_id`` may also be a column, giving each row the id of its own batch
    (several files written in one job).
    """
    batch_col = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    (
        silver.withColumn(BATCH_ID, batch_col)
        .select(*SILVER_COLUMNS, BATCH_ID)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*SILVER_PARTITIONS, BATCH_ID)
        .parquet(root)
    )


def overwrite_silver(silver: DataFrame, root: str, partitions=SILVER_PARTITIONS) -> None:
    """Replace a whole partitioned table with ``silver``."""
    silver.write.mode("overwrite").option("compression", "snappy").partitionBy(*partitions).parquet(root)


def hide_batch(spark: SparkSession, root: str, stored: str) -> None:
    """Leave the rows stored under this id out of Silver from now on."""
    fs.touch(spark, f"{root}_log/withdrawn/{quote(stored, safe='')}")


def hidden_batches(spark: SparkSession, root: str) -> list[str]:
    """Stored ids of withdrawn batches."""
    return sorted(map(unquote, fs.list_names(spark, f"{root}_log/withdrawn")))


def _merges(spark: SparkSession, root: str) -> tuple[int, dict[str, dict]]:
    """Number of the last merge, and for each merged month its folder and the batch folders in it."""
    last = max((int(m.group(1)) for n in fs.list_names(spark, f"{root}_log") if (m := _MERGE.match(n))), default=0)
    return last, json.loads(fs.read_text(spark, f"{root}_log/merged-{last:09d}.json")) if last else {}


@dataclass(frozen=True)
class Month:
    """The live files of one Silver month."""

    year: int
    month: int
    batches: list[str]  # folders of batches that aren't merged
    merged: str | None  # folder of merged batches
    files: int
    size: int

    @property
    def path(self) -> str:
        return f"pickup_year={self.year}/pickup_month={self.month}"


def silver_months(spark: SparkSession, root: str) -> list[Month]:
    """Every month with its live folders, number of data files and bytes, from listings alone."""
    merges, found = _merges(spark, root)[1], []
    for year in (n for n in fs.list_names(spark, root) if n.startswith("pickup_year=")):
        for month in (n for n in fs.list_names(spark, f"{root}/{year}") if n.startswith("pickup_month=")):
            path = f"{year}/{month}"
            merge = merges.get(path, {"into": None, "batches": []})
            gone = set(merge["batches"])
            batches = [n for n in fs.list_names(spark, f"{root}/{path}") if n.startswith(BATCH_ID) and n not in gone]
            # one look at the whole month, unless merged batches still lie in it
            live = [f"{root}/{path}/{n}" for n in batches] if gone else [f"{root}/{path}"]
            live += [f"{root}_merged/{path}/{merge['into']}"] if merge["into"] else []
            sizes = [fs.files_and_bytes(spark, folder) for folder in live]
            files, size = (sum(x) for x in zip(*sizes, strict=True)) if sizes else (0, 0)
            numbers = (int(n.partition("=")[2]) for n in (year, month))
            found.append(Month(*numbers, batches, merge["into"], files, size))
    return sorted(found, key=lambda m: (m.year, m.month))


def read_silver(spark: SparkSession, root: str, with_batch_id: bool = False) -> DataFrame:
    """Silver as stored (18 columns, year and month recovered from the folders)."""
    merges, hidden = _merges(spark, root)[1], hidden_batches(spark, root)
    if merges:
        df = _read_with_merges(spark, root, merges)
    else:
        try:
            df = spark.read.schema(SILVER_STORED_SCHEMA).parquet(root)
        except AnalysisException:
            df = spark.createDataFrame([], SILVER_STORED_SCHEMA)
    if hidden:
        df = df.where(F.col(BATCH_ID).isNull() | ~F.col(BATCH_ID).isin(hidden))
    return df.select(*SILVER_COLUMNS, *[BATCH_ID] * with_batch_id)


def _read_with_merges(spark: SparkSession, root: str, merges: dict[str, dict]) -> DataFrame:
    months = silver_months(spark, root)
    # a month that was never merged is read as one folder
    folders = [f"{root}/{m.path}/{n}" for m in months if m.path in merges for n in m.batches]
    folders += [f"{root}/{m.path}" for m in months if m.path not in merges]
    merged = [f"{root}_merged/{m.path}/{m.merged}" for m in months if m.merged]
    df = spark.createDataFrame([], SILVER_STORED_SCHEMA)
    if folders:
        df = spark.read.schema(SILVER_STORED_SCHEMA).option("basePath", root).parquet(*folders)
    if merged:
        schema = T.StructType([*SILVER_STORED_SCHEMA.fields, T.StructField(SOURCE_BATCH, T.StringType())])
        rows = spark.read.schema(schema).option("basePath", f"{root}_merged").parquet(*merged)
        df = df.unionByName(rows.withColumn(BATCH_ID, F.col(SOURCE_BATCH)).drop(SOURCE_BATCH))
    return df


def merge_files(spark: SparkSession, root: str, finished: DataFrame, target: int = 128 << 20) -> None:
    """Merge the files of each Silver month into files of about ``target`` bytes.

    ``finished`` (batch) names the stored ids that may be merged; others, such as
    those of a batch that still has to be written again, stay as they are.
    Months that have no more files than they need are left alone.  Only a
    month's own files are read and written, whatever the size of the table.
    """
    number, merges = _merges(spark, root)
    due = [m for m in silver_months(spark, root) if m.files > max(1, math.ceil(m.size / target))]
    ids = sorted({unquote(n.partition("=")[2]) for m in due for n in m.batches})
    known = spark.createDataFrame([(x,) for x in ids], "batch string")
    open_ = {row.batch for row in known.join(finished, "batch", "left_anti").collect()} - set(hidden_batches(spark, root))
    if not due or len(ids) == len(open_):
        return
    token = f"merge-{uuid.uuid4().hex[:12]}"
    files = {m.year * 12 + m.month: max(1, math.ceil(m.size / target)) for m in due}
    month = F.col("pickup_year") * 12 + F.col("pickup_month")
    count = F.create_map(*[F.lit(x) for pair in files.items() for x in pair])[month]
    rows = read_silver(spark, root, with_batch_id=True).where(month.isin(list(files)) & ~F.col(BATCH_ID).isin(sorted(open_)))
    dealt = rows.withColumn("_file", F.monotonically_increasing_id() % count)
    dealt = dealt.repartition(sum(files.values()), *SILVER_PARTITIONS, "_file").drop("_file")
    merged = dealt.withColumnRenamed(BATCH_ID, SOURCE_BATCH).withColumn(BATCH_ID, F.lit(token))
    merged.write.mode("append").option("compression", "snappy").partitionBy(*SILVER_PARTITIONS, BATCH_ID).parquet(f"{root}_merged")
    for m in due:
        done = [n for n in m.batches if unquote(n.partition("=")[2]) not in open_]
        before = merges.get(m.path, {"batches": []})["batches"]
        written = fs.exists(spark, f"{root}_merged/{m.path}/{BATCH_ID}={token}")
        merges[m.path] = {"into": f"{BATCH_ID}={token}" if written else None, "batches": before + done}
    fs.write_text_atomically(spark, f"{root}_log/merged-{number + 1:09d}.json", json.dumps(merges, sort_keys=True))


def remove_batch(spark: SparkSession, root: str, batch_id: str) -> None:
    """Remove the Silver partitions this run wrote for ``batch_id`` (used when a batch is quarantined)."""
    folder = f"{BATCH_ID}={batch_id}"
    for year in fs.list_names(spark, root):
        if not year.startswith("pickup_year="):
            continue
        for month in fs.list_names(spark, f"{root}/{year}"):
            if month.startswith("pickup_month="):
                fs.delete_tree(spark, f"{root}/{year}/{month}/{folder}")
