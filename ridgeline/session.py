"""Session settings and shared storage locations.

Jobs that keep state (stored tables, stream checkpoints, resumable replays)
put it under the shared folder named by ``spark.checkpoint.dir``.  On a
cluster that folder must be a shared file system; a local fallback is only
created when Spark runs in local mode and no folder is configured.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ridgeline", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the library expects: UTC, ANSI, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: calendar dates are UTC dates, and Python gets pages in batches of bounded size."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored state, read from ``spark.checkpoint.dir``.

    When it is unset and Spark runs locally, a private folder is created and
    registered as the checkpoint folder; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="ridgeline-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the checkpoint root; the first write creates it."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/ridgeline-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def drop_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_run_dir` named in this run, once nothing reads it any more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` materialized in the checkpoint folder, so later stages and retries start from the files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
