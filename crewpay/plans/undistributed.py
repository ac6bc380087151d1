"""Jobs for sales that no crew shares: credits to the people named to receive
them, and a flag on the transactions concerned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN, Span
from crewpay.operators import crediting as cr
from crewpay.plans.calendar import SPAN_END, SPAN_START
from crewpay.session import work_dir
from crewpay.sources import Tables
from crewpay.sources.store import kept_aside, overwrite_partitions, read_slices, write_table


def assign_undistributed(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Credits of undistributed sales, production and transfers."""
    t = Tables(spark, base)
    return cr.assign_undistributed(t.txns, t.product_factors, cr.undistributed_roster(t.roster_statuses), span)


def flag_undistributed(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Whether each sale, transfer and price-section row is undistributed."""
    t = Tables(spark, base)
    return cr.flag_undistributed(t.txns, t.product_factors, cr.undistributed_roster(t.roster_statuses), span)


def undistributed_sales_run(
    spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, state: str | None = None
) -> DataFrame:
    """Credit undistributed transactions to the people named to receive them.

    Under ``state`` (a new folder by default) the credits are added to the stored
    ``assignments``, where those of earlier runs stay and none is added twice, and
    the span's ``facts`` are stored with their flag. Returns each credit with its
    transaction's flag, and flagged transactions that credit nobody."""
    t = Tables(spark, base)
    root = state or work_dir(spark, "undistributed")
    credits = kept_aside(assign_undistributed(spark, base, span), "undistributed_credits")
    flagged = kept_aside(
        flag_undistributed(spark, base, span).filter("is_undistributed").select("txn_id", "txn_date"), "flagged"
    )
    stored = read_slices(spark, f"{root}/assignments", ["txn_date"])
    key = ["txn_date", "txn_id", "employee_id"]
    added = credits if stored is None else kept_aside(credits.join(stored, key, "left_anti"), "added_credits")
    write_table(added, f"{root}/assignments", ["txn_date"], mode="append")
    marked = flagged.withColumn("is_undistributed", F.lit(True))
    facts = t.txns.filter(cr.in_span("txn_date", span)).join(marked, ["txn_id", "txn_date"], "left")
    facts = facts.withColumn("is_undistributed", F.coalesce("is_undistributed", F.lit(False)))
    overwrite_partitions(facts, f"{root}/facts", ["txn_date"])
    return (
        credits.select("txn_id", "employee_id", "set_number", "txn_date")
        .join(marked, ["txn_id", "txn_date"], "full")
        .select("txn_id", "employee_id", "set_number", "txn_date", F.coalesce("is_undistributed", F.lit(False)).alias("is_flagged"))
    )


# --- reference SQL -------------------------------------------------------------

_CTES = f"""
crew AS (SELECT DISTINCT store_id, station_id, work_date, employee_id FROM roster_statuses WHERE gets_undistributed),
product_stations AS (SELECT DISTINCT store_id, product_id, station_id FROM product_factors),
day AS (SELECT * FROM txns WHERE txn_date BETWEEN {SPAN_START} AND {SPAN_END})
"""

ASSIGN_UNDISTRIBUTED_SQL = f"""
WITH {_CTES},
targets AS (
  SELECT d.tenant, d.txn_id, d.txn_date, d.sales_order_id, d.unit_id, d.line_number, ps.station_id
  FROM day d JOIN product_stations ps ON ps.store_id = d.line_number AND ps.product_id = d.product_id
  WHERE d.event_type IN ('VENTA DIARIA', 'PRODUCCION DIARIA', 'TRANSFERENCIA DIARIA')
  UNION ALL
  SELECT d.tenant, d.txn_id, d.txn_date, d.sales_order_id, d.unit_id, d.line_number, st.station_id
  FROM day d, (VALUES (1), (3), (4)) st(station_id)
  WHERE d.product_id = '9999999908026' AND d.event_type = 'VENTA DIARIA')
SELECT DISTINCT t.tenant, t.txn_id, substring(CAST(t.txn_id AS VARCHAR), 11, 8) || c.employee_id AS set_number,
  t.txn_date, t.sales_order_id, c.employee_id, t.unit_id
FROM targets t JOIN crew c ON c.store_id = t.line_number AND c.station_id = t.station_id AND c.work_date = t.txn_date
"""

FLAG_UNDISTRIBUTED_SQL = f"""
WITH {_CTES},
on_roster AS (SELECT DISTINCT store_id, station_id FROM crew),
facts AS (
  SELECT txn_id, txn_date, TRY_CAST(line_number AS INTEGER) AS store_id, product_id,
    event_type IN ('VENTA DIARIA', 'TRANSFERENCIA DIARIA') AS sold,
    coalesce(product_id = '9999999908026', false) AS priced
  FROM day)
SELECT f.txn_id, f.txn_date, f.store_id, f.product_id,
  (f.sold AND EXISTS (SELECT 1 FROM product_stations ps JOIN on_roster r USING (store_id, station_id)
                      WHERE ps.store_id = f.store_id AND ps.product_id = f.product_id))
  OR (f.priced AND EXISTS (SELECT 1 FROM on_roster r WHERE r.store_id = f.store_id AND r.station_id IN (1, 3, 4)))
  AS is_undistributed
FROM facts f WHERE f.sold OR f.priced
"""

UNDISTRIBUTED_SALES_RUN_SQL = f"""
WITH credits AS ({ASSIGN_UNDISTRIBUTED_SQL}),
flagged AS (SELECT txn_id, txn_date FROM ({FLAG_UNDISTRIBUTED_SQL}) f WHERE is_undistributed)
SELECT txn_id, c.employee_id, c.set_number, txn_date, f.txn_id IS NOT NULL AS is_flagged
FROM credits c FULL JOIN flagged f USING (txn_id, txn_date)
"""
