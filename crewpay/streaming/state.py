"""Replay-safe state for feeds read as streams.

Each micro-batch writes its rows into a change log partitioned by
(bucket, batch_id) with dynamic partition overwrite: a batch that is run
again after a failure rewrites exactly its own partitions, so nothing is
lost or loaded twice. The bucket is a hash of the row's business key.

The current table is partitioned by bucket. After logging a batch, only
the buckets it touched are recomputed from the log (the read is pruned to
those buckets) and overwritten, so each batch costs in proportion to the
keys it touches, not to the whole history.

Spark plans a micro-batch's own DataFrame without adaptive execution, so
the batch is only written, with no shuffle; the touched buckets and the
rebuild are read back from the log through the job's session, where
adaptive execution sizes every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.sources.store import kept_aside, overwrite_partitions, read_slices, replace_slices

BUCKET = "bucket"
BATCH = "batch_id"


def bucket_of(cols: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def log_batch(rows: DataFrame, batch_id: int, log_path: str) -> None:
    """Write the batch's rows (with a bucket column) as its own log
    partitions; a replay of the same batch id replaces them."""
    overwrite_partitions(
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")), log_path, [BUCKET, BATCH], rebalance=False
    )


def logged_buckets(spark: SparkSession, log_path: str, batch_id: int) -> DataFrame:
    """The buckets a logged batch touched, read back from its partitions."""
    return spark.read.parquet(log_path).filter(F.col(BATCH) == F.lit(batch_id)).select(BUCKET).distinct()


def refresh_buckets(
    spark: SparkSession,
    batch_id: int,
    log_path: str,
    table_path: str,
    rebuild: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the current table for the buckets the logged batch
    ``batch_id`` touched and overwrite those bucket partitions. ``rebuild``
    maps log rows (with their ``batch_id``) to current rows carrying their
    own bucket column; rows of other buckets it yields are dropped. A bucket
    that no row is left for ends up empty."""
    buckets = logged_buckets(spark, log_path, batch_id)
    # A semi-join on the partition column: dynamic partition pruning reads
    # only the touched buckets of the log.
    log = spark.read.parquet(log_path).join(F.broadcast(buckets), BUCKET, "left_semi")
    fresh = rebuild(log).join(F.broadcast(buckets), BUCKET, "left_semi")
    replace_slices(kept_aside(fresh, "buckets"), buckets, table_path, [BUCKET])


def current_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    df = read_slices(spark, table_path, [BUCKET])
    return None if df is None else df.drop(BUCKET)
