"""Session helpers: a local session for development and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "starloom.warehouse.dir"


def local_session(cores: int = 8, app: str = "starloom") -> SparkSession:
    """A local session with adaptive execution on and a shuffle width matched to the cores."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """Root folder for stored tables, visible to every executor.

    Uses ``starloom.warehouse.dir`` when set, else a folder under the cluster's
    ``spark.checkpoint.dir``. Raises when neither is configured, because a
    machine-local temporary folder would not survive the loss of an executor.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or starloom.warehouse.dir) to a shared folder "
            "before running jobs that store tables."
        )
    ensure_checkpoint_dir(spark)
    return ckpt.rstrip("/") + "/starloom"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the configured ``spark.checkpoint.dir`` if not done yet, or at a
    folder under ``starloom.warehouse.dir`` where that setting is absent."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(ckpt or f"{shared_root(spark)}/checkpoints")


def warehouse_root(spark: SparkSession) -> str:
    """The one folder under which all builds of the warehouse are stored and published."""
    return f"{shared_root(spark)}/warehouse"


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared root, never used before."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"{shared_root(spark)}/{tail}/{uuid.uuid4().hex}" if tail else f"{shared_root(spark)}/{uuid.uuid4().hex}"
