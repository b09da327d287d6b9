"""Spark session defaults and the shared working folder.

Jobs that store tables, models or streaming checkpoints write under one
working folder. On a cluster that folder must be shared storage, so it is
taken from the session: ``sparkrec.workspace`` if set, otherwise the
cluster's ``spark.checkpoint.dir``. Only a local-mode session without either
setting gets a fresh private folder, which lasts as long as the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "sparkrec.workspace"

# Version of the stored-table layout; a layout change gets a new folder, so
# tables written by an older layout are never read as the new one.
WORKSPACE_LAYOUT = "layout-2"


def build_session(
    app_name: str = "sparkrec",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed join partitions; the RocksDB state store keeps streaming
    state off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Tasks to split a stage into when a job sets the count itself: the
    session's ``spark.sql.shuffle.partitions``, which is to be sized to the
    data. The executors that happen to be up do not change it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if it is missing.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that is used
    as it is. A local-mode session without one gets a private folder so that
    ``DataFrame.checkpoint()`` works in tests and single-machine runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkrec-checkpoints-"))
    return sc.getCheckpointDir()


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream checkpoints.

    ``sparkrec.workspace`` if set; otherwise a folder under the cluster's
    ``spark.checkpoint.dir`` (its root, so that a later application finds
    the same tables and resumes the same streams); otherwise a folder under
    the session's own checkpoint folder.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    root = shared if shared else checkpoint_dir(spark)
    return f"{root.rstrip('/')}/sparkrec-workspace/{WORKSPACE_LAYOUT}"


def run_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for one job's outputs over one input folder.

    Naming it after the input folder keeps reruns over the same input in the
    same place (so keyed writes replace rather than add) while runs over
    different inputs never mix.
    """
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(where.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{workspace_dir(spark)}/{tag}/{name}"


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files under ``paths`` (names, sizes and
    modification times), so stored intermediate results are reused only
    while their inputs are unchanged."""
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for path in paths:
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        files = fs.listFiles(hadoop_path, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:12]
