"""Stored tables that are replaced whole.

A stored table is a folder of immutable versions. Writing a new version
never touches the old ones, and Spark's commit protocol marks a finished
version with ``_SUCCESS``; readers take the newest finished version. So a
reader sees either the old rows or the new rows, never a mix, and a job that
dies mid-write leaves no visible trace. Several tables can form one version.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def new_version_name() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table and return its path."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> str:
    """Write several tables as one new version and return its path; readers see all of them or none."""
    path = f"{folder.rstrip('/')}/{new_version_name()}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    fs, done = _fs(spark, f"{path}/_SUCCESS")
    fs.create(done).close()
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version, or None when there is none."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    names = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v") and fs.exists(p.suffix("/_SUCCESS")):
            names.append(p.getName())
    if not names:
        return None
    return f"{table_dir.rstrip('/')}/{max(names)}"


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def finished_batch(spark: SparkSession, path: str) -> int | None:
    """Number of the last batch that is completely written under ``path``."""
    fs, root = _fs(spark, path)
    names = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    done = [int(p.getName().removeprefix("batch=")) for p in names if p.getName().startswith("batch=") and fs.exists(p.suffix("/_SUCCESS"))]
    return max(done, default=None)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; for folders that the calling run has written itself."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def input_version(table: DataFrame) -> str:
    """Name of the present state of a table read from files.

    It changes whenever a file is added, removed or replaced. Executors gather
    it from the files' metadata; no column of the table is read.
    """
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = table.groupBy(*[F.col(c) for c in file]).count().toDF("path", "size", "changed", "rows")
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")), F.sum("rows")).first()
    return hashlib.sha1(f"{total[0]} {total[1]} {table.columns}".encode()).hexdigest()[:16]


class StoredSteps:
    """The steps of a long run, each stored under its name before the next one starts.

    A run that was stopped goes on after its last finished step when it is
    started again with the same folder. Name the folder after the input, so that
    new input starts from the beginning.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored result of a step, built now unless it is there."""
        path = f"{self.folder}/{name}"
        return self.spark.read.parquet(current_version(self.spark, path) or publish_version(self.spark, build(), path))


def _input_files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Name, size and time of change of every data file under a path."""
    fs, root = _fs(spark, path)
    found, files = set(), fs.listFiles(root, True)
    while files.hasNext():
        f = files.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def growing_state(spark: SparkSession, root: str, source: str) -> str:
    """Folder under ``root`` for state built from the files of ``source``, to which files are added.

    The same folder comes back as long as the files it was built from are still
    there unchanged, and a fresh one once they were replaced.
    """
    now = _input_files(spark, source)
    stored = read_current(spark, f"{root}/inputs")
    rows = stored.collect() if stored is not None else []
    known = {(r.file, r.size, r.changed) for r in rows}
    state = rows[0].state if rows and known <= now else f"{root}/{new_version_name()}"
    if now and known != now:
        listing = spark.createDataFrame([(state, *f) for f in sorted(now)], "state string, file string, size bigint, changed bigint")
        publish_version(spark, listing.coalesce(1), f"{root}/inputs")
    return state
