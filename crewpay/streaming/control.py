"""Production-control history kept current from the change feed as a stream.

The change feed is read with Structured Streaming. Each micro-batch is
logged under the buckets of the keys it touches (the new key, and for an
update also the old key), then the history of those buckets is rebuilt
from the log with the same type-2 rule as the batch job. Changes are
de-duplicated by ``seq``, so a replayed or repeated change is applied
once, and a change that arrives late is placed by its ``seq`` when its
buckets are rebuilt. No watermark is used: every change is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import UPDATE_OP
from crewpay.operators.changes import CONTROL_KEY, history_from_changes
from crewpay.sources.store import overwrite_partitions, read_if_exists
from crewpay.sources.tables import SCHEMAS
from crewpay.streaming.state import BATCH, BUCKET, bucket_of, current_table, log_batch, refresh_buckets

DEFAULT_BUCKETS = 64
# Change numbers in one partition of the table of applied changes.
SEQ_BLOCK = 1_000_000


def _key_bucket(image: str, buckets: int):
    return bucket_of([F.col(f"{image}.{c}") for c in CONTROL_KEY], buckets)


def history_sink(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
    """A ``foreachBatch`` function keeping the history under ``root``."""
    log_path = f"{root}/changes"
    table_path = f"{root}/history"

    def rebuild(log: DataFrame) -> DataFrame:
        # A seq already applied keeps the version of the earliest batch; a change
        # without one is left out.
        change = F.struct(*[c for c in log.columns if c not in ("seq", BUCKET, BATCH)])
        first = log.dropna(subset=["seq"]).groupBy("seq").agg(F.min_by(change, BATCH).alias("first"))
        history = history_from_changes(first.select("seq", "first.*"))
        return history.withColumn(BUCKET, bucket_of([F.col(c) for c in CONTROL_KEY], buckets))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A seq applied by an earlier batch is skipped, whatever its key.
        seq_block = F.floor(F.col("seq") / SEQ_BLOCK).cast("long").alias("seq_block")
        blocks = batch.select(seq_block).distinct()
        applied = read_if_exists(spark, f"{root}/applied")
        if applied is not None:
            earlier = applied.filter(F.col(BATCH) < F.lit(batch_id)).join(F.broadcast(blocks), "seq_block", "left_semi")
            batch = batch.join(earlier.select("seq"), "seq", "left_anti")
        batch = batch.dropDuplicates(["seq"]).persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        overwrite_partitions(
            batch.select("seq", seq_block, F.lit(batch_id).cast("long").alias(BATCH)),
            f"{root}/applied", ["seq_block", BATCH], rebalance=False,
        )
        tagged = batch.withColumn(
            BUCKET,
            F.explode(
                F.array_distinct(
                    F.array(
                        _key_bucket("after", buckets),
                        F.when(F.col("op") == UPDATE_OP, _key_bucket("before", buckets)).otherwise(
                            _key_bucket("after", buckets)
                        ),
                    )
                )
            ),
        )
        log_batch(tagged, batch_id, log_path)
        batch.unpersist()
        refresh_buckets(spark, batch_id, log_path, table_path, rebuild)

    return apply


def run_history_stream(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame | None:
    """Process every change file in ``feed_dir`` not yet processed (the
    checkpoint under ``root`` records progress) and return the history."""
    reader = spark.readStream.schema(SCHEMAS["control_changes"]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(feed_dir)
        .writeStream.foreachBatch(history_sink(spark, root, buckets))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, f"{root}/history")
