"""Jobs that look up store shrinkage.

Readings are the fact rows of the shrinkage type; each holds for its store
until the next one. The report probes every store with readings on every
live day period of the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewpay.config import DEFAULT_SPAN, Span
from crewpay.operators import shrinkage as shr
from crewpay.plans.calendar import OPEN, SPAN_END, SPAN_START, digits_sql
from crewpay.sources import Tables


def _report(spark: SparkSession, base: str, span: Span) -> DataFrame:
    t = Tables(spark, base)
    return shr.shrinkage_report(t.txns, t.periods, span)


def shrinkage_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's validity span, from its date to the next reading's."""
    return shr.shrinkage_intervals(shr.shrinkage_readings(Tables(spark, base).txns))


def shrinkage_actual(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """The actual in force for each store and day, twelve months back at most."""
    return _report(spark, base, span).select("store_id", "period_id", "probe_date", "actual")


def shrinkage_target(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """The target of the reading in force for each store and day."""
    return _report(spark, base, span).select("store_id", "period_id", "probe_date", "target")


def shrinkage_prior_sum(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Sum of up to three readings before the one in force, in the lookback."""
    return _report(spark, base, span).select("store_id", "period_id", "probe_date", "prior_sum")


def shrinkage_report(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Actual, target and prior sum for every store and day of the span."""
    return _report(spark, base, span)


# --- reference SQL -------------------------------------------------------------

_READINGS = f"""
readings AS (
  SELECT txn_id, {digits_sql('store_code')} AS store_id, txn_date, value AS actual, target
  FROM txns WHERE event_type = 'MERMA' AND {digits_sql('store_code')} IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY txn_date, txn_id) AS rn FROM readings)
"""

SHRINKAGE_INTERVALS_SQL = f"""
WITH {_READINGS}
SELECT txn_id, store_id, txn_date AS valid_from,
  coalesce(lead(txn_date) OVER (PARTITION BY store_id ORDER BY txn_date, txn_id), {OPEN}) AS valid_to,
  actual, target
FROM readings
"""

SHRINKAGE_REPORT_SQL = f"""
WITH {_READINGS},
probes AS (
  SELECT s.store_id, p.period_id, p.start_date AS probe_date
  FROM (SELECT DISTINCT store_id FROM readings) s
  CROSS JOIN periods p
  WHERE p.period_type = 'day' AND p.removed_date = {OPEN} AND p.start_date BETWEEN {SPAN_START} AND {SPAN_END}),
in_force AS (
  SELECT pr.*, (SELECT max(o.rn) FROM ordered o WHERE o.store_id = pr.store_id AND o.txn_date <= pr.probe_date) AS rn
  FROM probes pr),
hit AS (
  SELECT a.store_id, a.period_id, a.probe_date, a.rn,
    CASE WHEN o.txn_date >= a.probe_date - INTERVAL 12 MONTH THEN o.rn END AS vis_rn,
    o.actual, o.target
  FROM in_force a LEFT JOIN ordered o ON o.store_id = a.store_id AND o.rn = a.rn)
SELECT h.store_id, h.period_id, h.probe_date,
  CASE WHEN h.vis_rn IS NOT NULL THEN h.actual END AS actual,
  CASE WHEN h.vis_rn IS NOT NULL THEN h.target END AS target,
  (SELECT sum(p.actual) FROM ordered p
    WHERE h.vis_rn IS NOT NULL AND p.store_id = h.store_id AND p.rn BETWEEN h.vis_rn - 3 AND h.vis_rn - 1
      AND p.txn_date >= h.probe_date - INTERVAL 12 MONTH) AS prior_sum
FROM hit h
"""

SHRINKAGE_ACTUAL_SQL = f"SELECT store_id, period_id, probe_date, actual FROM ({SHRINKAGE_REPORT_SQL}) r"
SHRINKAGE_TARGET_SQL = f"SELECT store_id, period_id, probe_date, target FROM ({SHRINKAGE_REPORT_SQL}) r"
SHRINKAGE_PRIOR_SUM_SQL = f"SELECT store_id, period_id, probe_date, prior_sum FROM ({SHRINKAGE_REPORT_SQL}) r"
