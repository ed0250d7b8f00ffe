"""Small file-system operations through Hadoop's FileSystem API.

These work on whatever file system a path names (local, HDFS, object
stores), with the session's Hadoop configuration.  They are used only for
metadata: commit markers, listings, and removing folders the job itself wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=4)
def _path_class(jvm):
    # each part of a class name costs a call to the JVM
    return jvm.org.apache.hadoop.fs.Path


def _fs_and_path(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    # one call for all names, since each call to the JVM takes as long as a small listing
    found = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    paths = jvm.scala.runtime.ScalaRunTime.genericWrapArray(found).mkString("\0")
    return [path.rpartition("/")[2] for path in paths.split("\0")] if paths else []


def files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total size of the files below ``path``."""
    fs, p = _fs_and_path(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getFileCount(), summary.getLength()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` so that readers see either nothing or the whole file.

    The text goes to a hidden temporary file beside the target, which is then
    renamed; the rename fails if the target already exists.
    """
    write_texts_in_order(spark, {path: text})


def write_texts_in_order(spark: SparkSession, texts: Mapping[str, str]) -> None:
    """``write_text_atomically`` for several paths, which appear in the given order.

    Creating a file can take tens of milliseconds, so the hidden files are written
    side by side; only the renames come one after the other.
    """

    def hidden(path: str):
        fs, p = _fs_and_path(spark, path)
        tmp = _path_class(spark.sparkContext._jvm)(p.getParent(), "." + p.getName() + ".tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(texts[path].encode("utf-8")))
        finally:
            out.close()
        return fs, p, tmp

    written = _side_by_side(hidden, texts)
    for i, (fs, p, tmp) in enumerate(written):
        if fs.exists(p) or not fs.rename(tmp, p):
            for _, _, left in written[i:]:
                fs.delete(left, False)
            raise FileExistsError(str(p))


def _side_by_side(act: Callable, paths: Iterable[str]) -> list:
    paths = list(paths)
    if len(paths) < 2:
        return [act(path) for path in paths]
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(act, paths))


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small text file, read on the driver.

    ``path`` may also be a folder written by Spark holding one text part file.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.getFileStatus(p).isDirectory():
        parts = sorted(s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-"))
        if not parts:
            return ""
        p = parts[0]
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def touch(spark: SparkSession, *paths: str) -> None:
    """Create empty files (and their parent folders)."""

    def create(path: str) -> None:
        fs, p = _fs_and_path(spark, path)
        fs.create(p, True).close()

    _side_by_side(create, paths)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote itself in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
