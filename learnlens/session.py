"""Spark session settings and the shared work folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "learnlens") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    Taken from ``spark.checkpoint.dir`` as the cluster names it. Only a local
    session without that setting gets a fresh private folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            conf_dir = current.get()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf_dir = tempfile.mkdtemp(prefix="learnlens-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of one job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used after expensive shuffles that later stages read more than once, so a
    lost executor does not force a replay of the whole upstream plan.
    """
    work_dir(df.sparkSession)
    # Persist first so writing the checkpoint does not compute the plan twice.
    df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file calls accept the path."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "work_dir", "new_run_dir", "cut_lineage", "path_exists",
           "local_path", "RECOMMENDED_CONF"]
