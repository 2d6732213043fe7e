"""Session helpers: a local session for tests and the shared scratch folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "basketwise") -> SparkSession:
    """A single-machine session with adaptive execution and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only where none is configured.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketwise-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return f"{parent}/basketwise/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job's results for one input folder: the same one for each run, under the shared checkpoint folder."""
    parent = scratch_path(spark, name).rsplit("/", 1)[0]
    return f"{parent}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def to_local(path: str) -> str:
    """The local filesystem path of a ``file:`` URI, for small marker files."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def makedirs(path: str) -> None:
    if is_local_path(path):
        os.makedirs(to_local(path), exist_ok=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared scratch area and read it back.

    Like a checkpoint this cuts the lineage, so a table that feeds several consumers is
    computed once and a lost executor does not recompute it from the raw files; unlike a
    checkpoint, later scans of it prune columns and push filters into the files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
