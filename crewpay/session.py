"""Session helpers: the shared work folder and a configured local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the Spark context."""
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder")
        base = tempfile.mkdtemp(prefix="crewpay-")
        spark.conf.set(CHECKPOINT_KEY, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``).

    On a local master with no such setting, a temporary folder is created
    and recorded in the session, so local runs work out of the box. On a
    cluster the setting is required: a machine-local folder would be lost
    with its executor.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Settings for a large cluster. Adaptive execution measures every shuffle:
# it coalesces small partitions toward the advisory size, splits skewed
# join partitions, and turns a sort-merge join into a broadcast only when
# the measured side is under the threshold. The shuffle partition count is
# the upper bound it coalesces from; input splits are sized to fit a task.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_session(app: str = "crewpay", extra: dict[str, str] | None = None) -> SparkSession:
    """A session for a cluster with ``CLUSTER_SETTINGS`` (and ``extra``);
    ``spark.checkpoint.dir`` must be given by the cluster, naming a shared
    folder."""
    builder = SparkSession.builder.appName(app)
    for k, v in {**CLUSTER_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def local_session(cores: int = 8, app: str = "crewpay") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("CREWPAY_DRIVER_MEMORY", "8g"))
    )
    return builder.getOrCreate()
