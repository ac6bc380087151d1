"""The punch history kept current from the clock feed read as a stream.

Each micro-batch splits the feed into loadable insert readings and
quarantined rows. Readings are logged under the bucket of their key; the
current history of the touched buckets is one row per key with the load
date of its latest arrival. Taking the latest arrival is order-free, so
the result does not depend on how the feed is split into batches, and a
replayed batch rewrites its own log partitions and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.operators.roster import PUNCH_KEY, insert_punches, quarantine_punches
from crewpay.sources.feeds import stream_punch_feed_text
from crewpay.sources.store import overwrite_partitions, read_if_exists
from crewpay.sources.tables import SCHEMAS
from crewpay.streaming.state import BATCH, BUCKET, bucket_of, current_table, log_batch, refresh_buckets

DEFAULT_BUCKETS = 64


def merge_punches(log: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per punch key with the date of its latest arrival."""
    return (
        log.drop(BATCH)
        .groupBy(*PUNCH_KEY)
        .agg(F.max("received_at").alias("_latest"))
        .select(*PUNCH_KEY, F.to_date("_latest").alias("load_date"))
        .withColumn(BUCKET, bucket_of([F.col(c) for c in PUNCH_KEY], buckets))
    )


def punch_sink(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
    """A ``foreachBatch`` function keeping history and quarantine under ``root``."""
    log_path = f"{root}/readings"
    table_path = f"{root}/history"
    quarantine_path = f"{root}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(
            quarantine_punches(batch).withColumn(BATCH, F.lit(batch_id).cast("long")),
            quarantine_path,
            [BATCH],
            rebalance=False,
        )
        readings = insert_punches(batch).select(
            *PUNCH_KEY, "received_at", bucket_of([F.col(c) for c in PUNCH_KEY], buckets).alias(BUCKET)
        )
        log_batch(readings, batch_id, log_path)
        refresh_buckets(spark, batch_id, log_path, table_path, lambda log: merge_punches(log, buckets))

    return apply


def run_punch_stream(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    text: bool = False,
) -> DataFrame | None:
    """Process every feed file in ``feed_dir`` not yet processed and return
    the punch history. With ``text`` the files are delimited text with a
    header, every field read as text."""
    if text:
        stream = stream_punch_feed_text(spark, feed_dir, file_pattern, max_files_per_trigger)
    else:
        reader = spark.readStream.schema(SCHEMAS["punch_feed"]).option("pathGlobFilter", file_pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(feed_dir)
    query = (
        stream
        .writeStream.foreachBatch(punch_sink(spark, root, buckets))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, f"{root}/history")


def quarantine_table(spark: SparkSession, root: str) -> DataFrame | None:
    df = read_if_exists(spark, f"{root}/quarantine")
    return None if df is None else df.drop(BATCH)
