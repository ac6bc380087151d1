"""Temporary views for SQL users: every input table of a folder, plus the
derived tables most questions start from, so ``spark.sql`` can query them
by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crewpay.config import DEFAULT_SPAN, Span
from crewpay.operators import dimensions as dims
from crewpay.operators import roster as ro
from crewpay.sources.tables import SCHEMAS, Tables


def register_views(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, prefix: str = "") -> list[str]:
    """Register the folder's tables and the derived ``daily_roster`` and
    ``typed_transactions`` as temporary views; returns their names. Views
    are lazy: nothing is read until a query runs."""
    t = Tables(spark, base)
    names = []
    for name in SCHEMAS:
        getattr(t, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    derived = {
        "daily_roster": ro.daily_roster(t.role_shares, t.positions, t.rest_days, t.punch_feed, span),
        "typed_transactions": dims.typed_transactions(t.txns),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
