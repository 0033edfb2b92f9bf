"""Session settings and shared-storage folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; pin the session zone so dates and epochs agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a
    folder is created for this session. On a cluster the setting is required,
    because machine-local folders are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, object store) before running shoprec jobs"
            )
        configured = tempfile.mkdtemp(prefix="shoprec-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A folder that later sessions of the same cluster find again; the checkpoint root itself is new in each."""
    shared = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/shoprec-{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/shoprec-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Writes ``df`` to a fresh folder under the checkpoint root and reads it back.

    Used to cut long lineages at a stored table that survives executor loss.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
