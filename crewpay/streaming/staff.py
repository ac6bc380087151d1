"""Station staffing kept current from an employee feed read as a stream.

Feed rows are logged under the bucket of their (store, employee) key. The
staffing rows of a touched bucket are rebuilt from every logged row of its
keys: the latest row by ``seq`` places the employee at its role's
stations, and a NULL payee in any row of the key, old or new, removes the
mapping. Remembering every row of a key in the log is what keeps a past
NULL payee in force when later rows arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewpay.operators.changes import sync_station_staff
from crewpay.streaming.state import BATCH, BUCKET, bucket_of, current_table, log_batch, refresh_buckets

DEFAULT_BUCKETS = 64
EMPLOYEE_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("role_id", T.StringType()),
        T.StructField("payee_id", T.StringType()),
    ]
)


def _key_bucket(buckets: int):
    return bucket_of([F.col("store_id"), F.col("employee_id")], buckets)


def staff_sink(spark: SparkSession, root: str, role_stations: DataFrame, today: dt.date, buckets: int = DEFAULT_BUCKETS):
    """A ``foreachBatch`` function keeping the staffing table under ``root``."""
    log_path = f"{root}/feed"
    table_path = f"{root}/staff"

    def rebuild(log: DataFrame) -> DataFrame:
        rows = log.drop(BUCKET, BATCH).dropDuplicates(["seq", "store_id", "employee_id"])
        return sync_station_staff(None, rows, role_stations, today).withColumn(BUCKET, _key_bucket(buckets))

    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BUCKET, _key_bucket(buckets))
        log_batch(tagged, batch_id, log_path)
        refresh_buckets(spark, batch_id, log_path, table_path, rebuild)

    return apply


def run_staff_stream(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    role_stations: DataFrame,
    today: dt.date,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame | None:
    """Process every employee feed file in ``feed_dir`` not yet processed
    and return the staffing table."""
    reader = spark.readStream.schema(EMPLOYEE_FEED).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(feed_dir)
        .writeStream.foreachBatch(staff_sink(spark, root, role_stations, today, buckets))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, table_path=f"{root}/staff")
