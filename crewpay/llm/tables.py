"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs at most the
    tasks it was running, and nothing before this point is computed twice.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_written_order(df: DataFrame) -> DataFrame:
    """``df``, a table just read from Parquet files, in the order in which its
    rows were written. Spark itself reads files by size, not by name."""
    file = F.col("_metadata.file_name")
    # A longer name has a higher number: part-100000 comes after part-99999.
    return df.orderBy(F.length(file), file, F.col("_metadata.row_index"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bounded_sample(df: DataFrame, key: str, group: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each value of ``group``, or all if it has fewer.

    Rows are chosen by a hash of ``key``, so a rerun takes the same rows.
    Only the counts by group are gathered; ``group`` must have few values.
    """
    counts = df.groupBy(group).agg(F.count("*").alias("_n")).collect()
    keep = F.lit(False)
    share = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    for row in counts:
        keep = keep | (F.col(group).eqNullSafe(F.lit(row[0])) & (share < F.lit(bound / row["_n"])))
    return df.where(keep)


def fresh(*names: str) -> list[Column]:
    """The columns as new ones, so that a table can meet itself in a cogroup."""
    return [F.col(name).alias(name) for name in names]


def part(key: str, n: Column) -> Column:
    """Which of ``n`` blocks a row belongs to."""
    return F.pmod(F.xxhash64(F.col(key)), n).cast("int")


def each(n: Column) -> Column:
    """One row for each of ``n`` blocks."""
    return F.explode(F.sequence(F.lit(0), n.cast("int") - 1))


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
