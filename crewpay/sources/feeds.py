"""Readers for feed files as they arrive from the stores: delimited text,
every field read as text, then typed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewpay.sources.tables import SCHEMAS

# The clock feed's fields, all declared as text.
PUNCH_FEED_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS["punch_feed"].fields])


def read_punch_feed_text(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """The clock feed from delimited text files. Fields stay text (they are
    validated by the loaders, which quarantine bad rows); only the arrival
    time is typed. Empty fields stay empty strings, not NULL."""
    raw = (
        spark.read.schema(PUNCH_FEED_TEXT)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.withColumn("received_at", F.try_to_timestamp(F.col("received_at")).cast("timestamp_ntz"))


def stream_punch_feed_text(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*",
    max_files_per_trigger: int | None = None,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """The same reader as a file stream over ``folder``."""
    reader = (
        spark.readStream.schema(PUNCH_FEED_TEXT)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("emptyValue", "")
        .option("pathGlobFilter", file_pattern)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(folder)
    return raw.withColumn("received_at", F.try_to_timestamp(F.col("received_at")).cast("timestamp_ntz"))
