"""Versioned, replay-safe storage of the Gold summary.

Layout under the store root::

    snapshots/<version>-<token>/   Gold as written by one publish (Parquet)
    changes/<versions>-<token>/    state of versions committed together: each row once, with the
                                   ``first`` and ``last`` version that it belongs to
    _applied/<batch id>/<v>-<token> marker: the batch came into snapshot <v>-<token>,
                                   or left it if the name ends in ``-withdrawn``
    _commits/<version>.json        commit record: snapshot folder, batch ids
    _checkpoints/<version>.json    all commits up to a version, folded into one record
    _commits/after-<version>/      commit records since that checkpoint

A publish writes a brand-new snapshot folder and only then creates the commit
record, atomically.  Readers use the snapshot of the highest committed version,
so the previous Gold stays readable, unchanged, until the commit; a crash
before it leaves only an unreferenced folder.  Commit records also list the
batch ids applied in each version, which makes applying a batch a second time
a no-op.  The store assumes a single writer.

After ``fold_commits`` the latest version is found from the newest checkpoint and the
commits since, however many came before.  Older records stay where they are, so
earlier versions can still be read; they may be archived.

Before the first commit the state comes from an optional ``initial_state``
dataset, for instance the summary left by an earlier system.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecell.operators.commits import CHECKPOINT, folded_commits
from ridecell.operators.gold import with_averages
from ridecell.schemas import GOLD_COLUMNS, GOLD_SCHEMA, STATE_COLUMNS
from ridecell.sources import fs

STATE_SCHEMA = T.StructType([GOLD_SCHEMA[c] for c in STATE_COLUMNS])
CHANGES = "changes/"
CHANGES_SCHEMA = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), *STATE_SCHEMA.fields])
_COMMIT = re.compile(r"^(\d{9})\.json$")


def read_state(spark: SparkSession, path: str | None) -> DataFrame:
    """The six state columns of a Gold or summary dataset; empty when missing or empty.

    Only the state columns are read (stored averages are never trusted).
    """
    empty = spark.createDataFrame([], STATE_SCHEMA)
    if path is None:
        return empty
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return empty
    return df.select(*[F.col(c).cast(STATE_SCHEMA[c].dataType).alias(c) for c in STATE_COLUMNS])


class GoldStore:
    def __init__(self, spark: SparkSession, root: str, initial_state: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial_state = initial_state

    def checkpoints(self) -> list[int]:
        """Versions up to which the commit records have been folded, ascending."""
        found = (_COMMIT.match(n) for n in fs.list_names(self.spark, f"{self.root}/_checkpoints"))
        return sorted(int(m.group(1)) for m in found if m)

    def _commits_after(self, checkpoint: int | None) -> str:
        return f"{self.root}/_commits" + (f"/after-{checkpoint:09d}" if checkpoint else "")

    @property
    def commits_dir(self) -> str:
        """Folder of the commit records since the last checkpoint."""
        return self._commits_after(max(self.checkpoints(), default=None))

    def versions(self) -> list[int]:
        """Versions committed since the last checkpoint, and that of the checkpoint."""
        checkpoint = max(self.checkpoints(), default=None)
        found = (_COMMIT.match(n) for n in fs.list_names(self.spark, self._commits_after(checkpoint)))
        return sorted([checkpoint] * bool(checkpoint) + [int(m.group(1)) for m in found if m])

    def _commit_path(self, version: int) -> str:
        earlier = [v for v in self.checkpoints() if v < version]
        return f"{self._commits_after(max(earlier, default=None))}/{version:09d}.json"

    def latest_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def _record(self, path: str) -> dict:
        return json.loads(fs.read_text(self.spark, path))

    def _stored(self, version: int | None) -> tuple[int | None, str | None]:
        """The version (default: latest) and its folder below the root; None before any commit."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None, None
        folded = version in self.checkpoints()
        path = f"{self.root}/_checkpoints/{version:09d}.json" if folded else self._commit_path(version)
        return version, self._record(path)["snapshot"]

    def snapshot_path(self, version: int | None = None) -> str | None:
        """Folder of the committed Gold of ``version`` (default: latest); None before any commit.

        A version that is stored as changes is written out in full for this.
        """
        version, stored = self._stored(version)
        if stored is not None and stored.startswith(CHANGES):
            stored = f"snapshots/{version:09d}-{uuid.uuid4().hex[:12]}"
            self.read_gold(version).write.parquet(f"{self.root}/{stored}")
        return stored and f"{self.root}/{stored}"

    def read_gold(self, version: int | None = None) -> DataFrame:
        """Committed Gold (ten columns); empty before the first commit."""
        version, stored = self._stored(version)
        if stored is None:
            return self.spark.createDataFrame([], GOLD_SCHEMA)
        if stored.startswith(CHANGES):
            return self._from_changes(stored, version)
        return self.spark.read.schema(GOLD_SCHEMA).parquet(f"{self.root}/{stored}").select(*GOLD_COLUMNS)

    def _from_changes(self, folder: str, version: int) -> DataFrame:
        rows = self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{self.root}/{folder}")
        return with_averages(rows.where((F.col("first") <= version) & (F.col("last") >= version)))

    def read_state(self) -> DataFrame:
        """Six-column state of the latest commit, or the initial state before any.

        A committed snapshot that is missing is an error: going on without it
        would publish Gold without its history.
        """
        if self.latest_version() is None:
            return read_state(self.spark, self.initial_state)
        return self.read_gold().select(*STATE_COLUMNS)

    @property
    def applied_dir(self) -> str:
        return f"{self.root}/_applied"

    def _marker_dir(self, batch_id: str) -> str:
        return f"{self.applied_dir}/{quote(batch_id, safe='')}"

    def _checkpoint(self) -> tuple[int, DataFrame | None]:
        """The last checkpoint's version and its row (0 and None before the first)."""
        version = max(self.checkpoints(), default=0)
        if not version:
            return 0, None
        folder = self._record(f"{self.root}/_checkpoints/{version:09d}.json")["folder"]
        return version, self.spark.read.schema(CHECKPOINT).parquet(f"{self.root}/{folder}")

    def _commits(self) -> DataFrame:
        """Commit records since the last checkpoint."""
        schema = "version long, snapshot string, batches array<string>, withdrawn array<string>"
        if not fs.list_names(self.spark, self.commits_dir):
            return self.spark.createDataFrame([], schema).withColumnRenamed("batches", "batch_files")
        records = self.spark.read.json(f"{self.commits_dir}/*.json", schema=schema)
        return records.withColumnRenamed("batches", "batch_files")

    def fold_commits(self) -> int | None:
        """Fold all commits so far into one checkpoint record; returns its version.

        The record's table is complete before the checkpoint is named, so a crash
        leaves the commits as they were.  Without a new commit nothing happens.
        """
        latest, (version, earlier) = self.latest_version(), self._checkpoint()
        if latest is None or latest == version:
            return latest
        folder = f"_checkpoints/{latest:09d}-{uuid.uuid4().hex[:12]}"
        snapshot = self._record(self._commit_path(latest))["snapshot"]
        folded_commits(self._commits(), earlier).write.parquet(f"{self.root}/{folder}")
        record = json.dumps({"version": latest, "snapshot": snapshot, "folder": folder}, sort_keys=True)
        fs.write_text_atomically(self.spark, f"{self.root}/_checkpoints/{latest:09d}.json", record)
        return latest

    def known_batches(self) -> DataFrame:
        """One row (batch) for each id that any committed version applied, withdrawn ones included."""
        _, earlier = self._checkpoint()
        commits = self._commits()
        known = commits.select(F.explode("batch_files").alias("batch"))
        if earlier is not None:
            known = known.union(earlier.select(F.explode("applied_batches"))).union(earlier.select(F.explode("withdrawn_batches")))
        return known.distinct()

    def applied_batches(self) -> DataFrame:
        """One row (batch) for each id that the latest Gold holds."""
        state = folded_commits(self._commits(), self._checkpoint()[1])
        return state.select(F.explode("applied_batches").alias("batch"))

    def history(self, batch_id: str) -> tuple[bool, int]:
        """Whether the latest Gold holds ``batch_id``, and how often the batch was withdrawn.

        Each publish leaves a marker ``_applied/<id>/<version>-<token>`` before
        its commit record; a marker counts only when the committed record of
        that version names the same snapshot token (a crash before the commit
        leaves a marker that never matches).  This is one small listing,
        whatever the number of past batches.  What the last checkpoint covers
        is read from its record.
        """
        markers = sorted(fs.list_names(self.spark, self._marker_dir(batch_id)))
        latest = self.latest_version() if markers else None
        if latest is None:
            return False, 0
        applied, withdrawn = False, 0
        folded, record = self._checkpoint()
        if record is not None and int(markers[0].partition("-")[0]) <= folded:
            times = F.size(F.filter("withdrawn_batches", lambda name: name == batch_id))
            applied, withdrawn = record.select(F.array_contains("applied_batches", batch_id), times).first()
        for name in markers:
            version, token, *left = name.split("-")
            if folded < int(version) <= latest and self._record(self._commit_path(int(version)))["snapshot"].endswith(f"-{token}"):
                applied, withdrawn = not left, withdrawn + len(left)
        return applied, withdrawn

    def histories(self, batch_ids: Iterable[str]) -> dict[str, tuple[bool, int]]:
        """``history`` of several batches; one listing tells those that never came."""
        marked = set(fs.list_names(self.spark, self.applied_dir))
        return {x: self.history(x) if quote(x, safe="") in marked else (False, 0) for x in batch_ids}

    def is_applied(self, batch_id: str) -> bool:
        """Whether the latest Gold holds ``batch_id``."""
        return self.history(batch_id)[0]

    def publish(self, gold: DataFrame, batch_ids: Iterable[str], withdrawn: Iterable[str] = ()) -> int:
        """Write ``gold`` as a new snapshot and commit it as the next version.

        ``batch_ids`` came into it, ``withdrawn`` left it.
        """
        version = (self.latest_version() or 0) + 1
        token = uuid.uuid4().hex[:12]
        snapshot = f"snapshots/{version:09d}-{token}"
        gold.select(*GOLD_COLUMNS).write.mode("errorifexists").parquet(f"{self.root}/{snapshot}")
        path = self._commit_path(version)
        records = self._mark({path: (version, snapshot, batch_ids, withdrawn)})
        fs.write_text_atomically(self.spark, path, records[path])
        return version

    def publish_in_turn(self, states: DataFrame, batch_ids: list[str]) -> int:
        """Commit a version after each batch; returns the last.

        ``states`` holds the state after each batch, marked by ``turn`` (1 for the first
        batch), or by ``first`` and ``last`` where a row belongs to several turns.  It is
        written once for all versions, and the last one, which the next publish and SQL
        users read, also as a snapshot of its own.  Then they are committed one after the other.
        """
        before = self.latest_version() or 0
        latest, token = before + len(batch_ids), uuid.uuid4().hex[:12]
        first, last = ("turn", "turn") if "turn" in states.columns else ("first", "last")
        turns = [(F.col(name) + before).alias(end) for name, end in ((first, "first"), (last, "last"))]
        changes = f"{CHANGES}{before + 1:09d}-to-{latest:09d}-{token}"
        states.select(*turns, *STATE_COLUMNS).write.mode("errorifexists").parquet(f"{self.root}/{changes}")
        snapshot = f"snapshots/{latest:09d}-{token}"
        self._from_changes(changes, latest).write.mode("errorifexists").parquet(f"{self.root}/{snapshot}")
        commits = self.commits_dir
        numbered = enumerate(batch_ids, before + 1)
        versions = {f"{commits}/{v:09d}.json": (v, snapshot if v == latest else changes, [name], []) for v, name in numbered}
        fs.write_texts_in_order(self.spark, self._mark(versions))
        return latest

    def _mark(self, versions: dict[str, tuple[int, str, Iterable[str], Iterable[str]]]) -> dict[str, str]:
        """Leave the batches' markers; returns the text of each commit record, which names what was written.

        ``versions`` has for each record's path its version, folder, and the batches that came and left.
        """
        markers, records = [], {}
        for path, (version, snapshot, batch_ids, withdrawn) in versions.items():
            token = snapshot.rpartition("-")[2]
            record = {
                "version": version,
                "snapshot": snapshot,
                "batches": sorted(set(batch_ids)),
                "withdrawn": sorted(set(withdrawn)),
                "committed_at": datetime.now(timezone.utc).isoformat(),
            }
            for ids, end in ((record["batches"], ""), (record["withdrawn"], "-withdrawn")):
                markers += [f"{self._marker_dir(batch_id)}/{version:09d}-{token}{end}" for batch_id in ids]
            records[path] = json.dumps(record, sort_keys=True)
        fs.touch(self.spark, *markers)
        return records
