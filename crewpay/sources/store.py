"""Writing and re-reading job outputs.

Parquet tables cannot be updated in place, so a job that "replaces" rows
computes the next state of the slice it owns and writes it: whole tables
with overwrite, date slices with dynamic partition overwrite, and
append-only tables (history, ledgers, logs) with append.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crewpay.session import work_dir


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def kept_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, for steps
    that use it several times or replace a table it was read from."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the output partition before writing, so each task
    writes few files. Adaptive execution splits a partition too large for
    one task and merges small ones (the ``rebalance`` hint)."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = (by_partition(df, partition_by) if partition_by else df).write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; others stay.
    ``rebalance`` groups rows by partition first (see ``by_partition``)."""
    (
        (by_partition(df, partition_by) if rebalance else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format("parquet")
        .partitionBy(*partition_by)
        .save(path)
    )


def replace_slices(df: DataFrame, slices: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions named by ``slices`` with the rows of ``df``,
    also those for which ``df`` has no row. ``df`` is read twice, so it should be a
    stored table.

    A dynamic overwrite leaves a partition without new rows as it was, so each
    slice that ``df`` has nothing for gets one row with no value but its
    partition's. ``read_slices`` leaves those rows out."""
    emptied = slices.select(*partition_by).distinct().join(df.select(*partition_by).distinct(), partition_by, "left_anti")
    overwrite_partitions(df.unionByName(emptied, allowMissingColumns=True), path, partition_by)


def read_slices(spark: SparkSession, path: str, partition_by: list[str]) -> DataFrame | None:
    """A table kept by ``replace_slices``, or None when nothing was written."""
    table = read_if_exists(spark, path)
    return None if table is None else table.dropna("all", subset=[c for c in table.columns if c not in partition_by])
