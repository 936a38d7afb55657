"""Session defaults and the shared storage folder.

Jobs that persist tables (snapshots, stream state, quarantine) write under
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private folder, so tests can run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}

# Settings every job relies on: UTC clock, and adaptive execution with
# skew-join splitting (hot names and owners).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "dealscope", memory: str = "8g"
) -> SparkSession:
    """A local session for tests and single-machine runs (web UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", memory)
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Stable shared folder for tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local session
    without it gets one private folder per process, also registered as the
    RDD checkpoint folder so ``DataFrame.checkpoint()`` works. A cluster
    session without it is a configuration error: a machine-local folder would
    not survive executor loss.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running dealscope jobs on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="dealscope-")
    base = _LOCAL_FALLBACK[key]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def store_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named table under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def materialise(df, label: str):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but later readers get
    column pruning and filter pushdown: a report that needs three columns of
    a clean board reads three columns, not the whole rows. The copy is deleted
    when the application ends.
    """
    spark = df.sparkSession
    path = store_path(spark, "work", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
