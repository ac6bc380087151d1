"""Which embedding vectors can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, *more: Column) -> DataFrame:
    """``(vec_id, x)`` and ``more`` columns, with components as doubles, without
    the vectors that are null or empty or hold null, NaN or infinite components."""
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"), *more).where(
        F.col("x").isNotNull() & (F.size("x") > 0) & finite
    )


def one_each(rows: DataFrame, *more: Column) -> DataFrame:
    """``(vec_id, x)`` and ``more`` aggregates with one row for each id: rows that
    repeat it count once, and of different vectors the smallest is taken."""
    return rows.groupBy("vec_id").agg(F.min("x").alias("x"), *more)
