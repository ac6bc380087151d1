"""Shrinkage lookups.

A store's shrinkage reading holds from its date until the next reading of
the same store. A probe (store, date ``d``) sees the last reading on or
before ``d`` (readings ordered by date, then transaction id), but only if
it is no older than twelve months; the prior sum adds up to three readings
just before that one that also fall in the twelve-month lookback.

The as-of lookup is an equi-join: each reading's validity span is clipped
to the probes' span and exploded into dates, so the probes join on
(store, date) with no range condition. The spans of one store do not
overlap, so the exploded rows number at most stores x span days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewpay.config import DAY_PERIOD, OPEN_DATE, RULES, Rules, Span
from crewpay.functions.columns import MEASURE_TYPE, digits_to_int, explode_days, is_live, span_array

LOOKBACK_MONTHS = 12


def shrinkage_readings(txns: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Shrinkage readings with their store resolved from the text store
    code; readings whose code is not digits drop out."""
    return (
        txns.filter(F.col("event_type") == rules.shrinkage_type)
        .select(
            "txn_id",
            digits_to_int("store_code").alias("store_id"),
            "txn_date",
            F.col("value").alias("actual"),
            "target",
        )
        .filter(F.col("store_id").isNotNull())
    )


def _store_order() -> Window:
    return Window.partitionBy("store_id").orderBy("txn_date", "txn_id")


def shrinkage_intervals(readings: DataFrame) -> DataFrame:
    """Each reading with its validity ``[valid_from, valid_to)``: from its
    date to the next reading's date, open (2200-01-01) for the last one.
    Two readings on one date give the first an empty span."""
    w = _store_order()
    return readings.select(
        "txn_id",
        "store_id",
        F.col("txn_date").alias("valid_from"),
        F.coalesce(F.lead("txn_date").over(w), F.lit(OPEN_DATE)).alias("valid_to"),
        "actual",
        "target",
    )


def shrinkage_probes(readings: DataFrame, periods: DataFrame, span: Span) -> DataFrame:
    """(store, day period, date) for every store with readings and every
    live day period starting in the span."""
    days = periods.filter(
        (F.col("period_type") == DAY_PERIOD)
        & is_live()
        & F.col("start_date").between(F.lit(span.start), F.lit(span.end))
    ).select("period_id", F.col("start_date").alias("probe_date"))
    stores = readings.select("store_id").distinct()
    # The calendar has one row per day period and does not grow with the data.
    return stores.withColumn("probe_date", F.explode(span_array(span))).join(
        F.broadcast(days), "probe_date"
    ).select("store_id", "period_id", "probe_date")


def shrinkage_lookup(probes: DataFrame, readings: DataFrame, span: Span) -> DataFrame:
    """Actual, target and prior sum of the reading in force for each probe.

    ``probes`` holds (store_id, period_id, probe_date) with dates inside
    ``span``. Every output column may be NULL.
    """
    w = _store_order()
    ordered = readings.select(
        "store_id",
        "txn_date",
        "actual",
        "target",
        F.coalesce(F.lead("txn_date").over(w), F.lit(OPEN_DATE)).alias("valid_to"),
        *[F.lag("txn_date", k).over(w).alias(f"_d{k}") for k in (1, 2, 3)],
        *[F.lag("actual", k).over(w).alias(f"_v{k}") for k in (1, 2, 3)],
    )
    in_force = ordered.withColumn(
        "probe_date", F.explode(explode_days(F.col("txn_date"), F.col("valid_to"), span))
    ).drop("valid_to")
    j = probes.join(in_force, ["store_id", "probe_date"], "left")
    lookback = F.add_months(F.col("probe_date"), -LOOKBACK_MONTHS)
    visible = F.col("txn_date") >= lookback
    parts = [F.when(visible & (F.col(f"_d{k}") >= lookback), F.col(f"_v{k}")) for k in (1, 2, 3)]
    any_part = parts[0].isNotNull() | parts[1].isNotNull() | parts[2].isNotNull()
    total = F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0)) + F.coalesce(parts[2], F.lit(0))
    return j.select(
        "store_id",
        "period_id",
        "probe_date",
        F.when(visible, F.col("actual")).cast(MEASURE_TYPE).alias("actual"),
        F.when(visible, F.col("target")).cast(MEASURE_TYPE).alias("target"),
        F.when(any_part, total).cast(MEASURE_TYPE).alias("prior_sum"),
    )


def shrinkage_report(txns: DataFrame, periods: DataFrame, span: Span, rules: Rules = RULES) -> DataFrame:
    """Actual, target and prior sum for every store with readings and every
    live day period of the span."""
    readings = shrinkage_readings(txns, rules)
    return shrinkage_lookup(shrinkage_probes(readings, periods, span), readings, span)
