"""Session helpers: time zone, shared scratch location and a builder for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make timestamps render in UTC; calendar parts are computed zone-free regardless."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, read from the session.

    ``spark.checkpoint.dir`` is preferred; a directory given to ``SparkContext.setCheckpointDir``
    is accepted as well. Nothing machine-local is invented here: a cluster job without a shared
    checkpoint folder fails loudly instead of writing to a local disk that executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach."
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables of one run.

    It lies in a folder of its own for each call, which Hadoop deletes when the application ends.
    """
    folder = f"{checkpoint_root(spark)}/postscope/scratch/{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/{purpose}"


def state_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job's durable output or state, keyed by the job and its input path.

    Re-running a job on the same input resumes from (or reuses) what it stored before; a
    different input gets a different folder.
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex
    return f"{checkpoint_root(spark)}/postscope/{job}/{key}"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "postscope") -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created under ``scratch_path`` once nothing reads it."""
    if "/postscope/scratch/" not in path:
        raise ValueError(f"not a scratch folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
