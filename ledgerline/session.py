"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A session with UTC time, AQE and Arrow, for local runs and tests.

    On a cluster pass the cluster's master and size ``shuffle_partitions`` to
    the data (about 128-256 MB per partition); AQE coalesces small ones.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's checkpoint directory.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only when neither is set, as in local tests, a
    local folder is created and registered as the checkpoint directory.
    """
    base = _checkpoint_base(spark)
    path = base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory in use, registering one only when none is set."""
    return _checkpoint_base(spark)


def _checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = None
    try:
        base = sc.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
            return base
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        base = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir() or base
    return base


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as a Parquet table under the checkpoint directory and read it back.

    This cuts the lineage with one job: later plans start from the written
    table, and a lost executor's share is re-read from shared storage rather
    than recomputed.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
