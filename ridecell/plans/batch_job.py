"""The incremental batch job: one landed batch into Silver and a new Gold snapshot.

``process_batch`` is idempotent per batch id.  A batch whose id is already in
a committed Gold version is skipped.  Otherwise its Silver rows replace any
earlier attempt's rows of the same id (dynamic partition overwrite), the batch
totals are merged into the latest committed state, and the new Gold is
published as a fresh snapshot and then committed.  A crash at any point leaves
the previous Gold readable and unchanged, and running the batch again
completes it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.functions.geo import DEFAULT_GRID, HexGrid
from ridecell.operators import gold
from ridecell.operators.silver import to_silver
from ridecell.session import shared_root, use_utc
from ridecell.sources.bronze import by_batch_file, landed_batches
from ridecell.sources.gold_store import GoldStore
from ridecell.sources.silver_store import append_silver, stored_id


# Batches whose Silver rows and Gold versions are written by the same jobs.  A longer
# backlog is applied in so many parts, as each part reads through all raw rows.
BATCHES_A_JOB = 512
MOST_PARTS = 8


@dataclass(frozen=True)
class StorePaths:
    """Where one deployment keeps Silver and Gold, and the state Gold starts from."""

    silver: str
    gold: str
    initial_state: str | None = None

    @classmethod
    def under(cls, root: str, initial_state: str | None = None) -> StorePaths:
        root = root.rstrip("/")
        return cls(f"{root}/silver", f"{root}/gold", initial_state)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, initial_state: str | None = None) -> StorePaths:
        """New, empty stores for one run of ``job`` under the session's shared root."""
        return cls.under(f"{shared_root(spark)}/ridecell/{job}/{uuid.uuid4().hex}", initial_state)

    def gold_store(self, spark: SparkSession) -> GoldStore:
        return GoldStore(spark, self.gold, self.initial_state)


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    paths: StorePaths,
    batch_id: str,
    grid: HexGrid = DEFAULT_GRID,
    check_applied: bool = True,
) -> int | None:
    """Apply one batch of raw rows; returns the committed Gold version, or None on a replay."""
    use_utc(spark)
    store = paths.gold_store(spark)
    applied, withdrawals = store.history(batch_id)
    if check_applied and applied:
        return None
    silver = to_silver(batch, grid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_silver(silver, paths.silver, stored_id(batch_id, withdrawals))
        state = gold.merge_units(gold.state_units(store.read_state()), gold.batch_units(silver))
        return store.publish(gold.gold_from_units(state), [batch_id])
    finally:
        silver.unpersist()


def _dealt_by_file(rows: DataFrame) -> DataFrame:
    """Raw rows dealt out over all cores, so that a batch leaves few files in Silver.

    What one input split holds of a batch stays together; a large batch lies in many splits.
    """
    tasks = max(2 * rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    return rows.withColumn("_split", F.spark_partition_id()).repartition(tasks, "batch_file", "_split").drop("_split")


def process_file_group(
    spark: SparkSession,
    bronze: DataFrame,
    paths: StorePaths,
    names: list[str],
    grid: HexGrid = DEFAULT_GRID,
    commit_each: bool = False,
) -> int | None:
    """Apply several landed batch files in one Gold commit; returns the version, or None.

    Files already applied are left out, so a replayed group adds only what is
    new.  Each file's Silver rows are written under its own name as batch id
    (dynamic partition overwrite), and the commit records every name, so later
    replays of single files are recognised too.

    With ``commit_each``, every file gets a Gold version and a commit of its own, in the
    order of ``names``, as if the files had been applied one by one; returns the
    last version.
    """
    use_utc(spark)
    store = paths.gold_store(spark)
    known = store.histories(names)
    todo = [name for name, (applied, _) in known.items() if not applied]
    if not todo:
        return None
    again = [x for name in todo if known[name][1] for x in (F.lit(name), F.lit(stored_id(name, known[name][1])))]
    ids = F.coalesce(F.create_map(*again)[F.col("batch_file")], "batch_file") if again else F.col("batch_file")
    rows = _dealt_by_file(bronze.where(F.col("batch_file").isin(todo)))
    silver = to_silver(rows, grid, carry=("batch_file",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_silver(silver, paths.silver, ids)
        if commit_each:
            turns = spark.createDataFrame(list(enumerate(todo, 1)), "turn long, batch_file string")
            units = gold.batch_units(silver, ["batch_file"]).join(F.broadcast(turns), "batch_file")
            states = gold.states_by_turns(gold.state_units(store.read_state()), units, len(todo))
            return store.publish_in_turn(gold.units_to_state(states, ["first", "last"]), todo)
        state = gold.merge_units(gold.state_units(store.read_state()), gold.batch_units(silver))
        return store.publish(gold.gold_from_units(state), todo)
    finally:
        silver.unpersist()


def pending_batches(spark: SparkSession, landing_log: DataFrame, paths: StorePaths) -> list[str]:
    """Landed batch files never applied, in order of first landing.

    A withdrawn batch doesn't come back by itself; ``process_batch`` applies it again.
    The known ids are subtracted with an anti join in Spark, so only the
    names still to do reach the driver, however many batches came before.
    """
    known = paths.gold_store(spark).known_batches()
    todo = landed_batches(landing_log).join(known, F.col("batch_file") == F.col("batch"), "left_anti")
    ordered = todo.orderBy("landed_at", "landing_id", "batch_file").select("batch_file")
    return [r.batch_file for r in ordered.collect()]


def apply_landed_batches(
    spark: SparkSession,
    landing_log: DataFrame,
    bronze: DataFrame,
    paths: StorePaths,
    grid: HexGrid = DEFAULT_GRID,
    batches: Iterable[str] | None = None,
    group_size: int = 1,
) -> DataFrame:
    """Apply every landed, not yet applied batch file once, in landing order; return final Gold.

    ``bronze`` holds the raw rows with their ``batch_file``.  Gold is committed after
    each batch (or after each group of ``group_size`` files), so a stop at
    any point resumes with the next unapplied batch.  Re-landed names and
    empty files change nothing.

    The jobs that write Silver and Gold take ``BATCHES_A_JOB`` batches at a time, or more of a
    long backlog.  If one fails, its batches are halved again and again, so that only the
    faulty one and those after it are left.
    """
    todo = list(batches) if batches is not None else pending_batches(spark, landing_log, paths)
    if group_size > 1:
        with by_batch_file(bronze.where(F.col("batch_file").isin(todo))) as files:
            for i in range(0, len(todo), group_size):
                process_file_group(spark, files, paths, list(dict.fromkeys(todo[i : i + group_size])), grid)
    else:
        size = max(BATCHES_A_JOB, math.ceil(len(todo) / MOST_PARTS))
        for i in range(0, len(todo), size):
            _apply_in_turn(spark, bronze, paths, list(dict.fromkeys(todo[i : i + size])), grid)
    return paths.gold_store(spark).read_gold()


def _apply_in_turn(spark: SparkSession, bronze: DataFrame, paths: StorePaths, names: list[str], grid: HexGrid) -> None:
    """Apply batches in the order of ``names``, up to the first that fails; its error is raised."""
    try:
        process_file_group(spark, bronze, paths, names, grid, commit_each=True)
    except Exception:
        if len(names) == 1:
            raise
        middle = len(names) // 2
        for part in (names[:middle], names[middle:]):
            _apply_in_turn(spark, bronze, paths, part, grid)
