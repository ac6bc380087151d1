"""Closing one business day: the roster, its shares and the day's credits.

Each step writes the slice it owns under ``out`` and reads the previous
step's output back, so the day's roster is computed once and every later
step starts from the stored table (lineage is cut at each write). Every
write replaces only the day's partitions, so closing a day twice leaves
the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import RULES, Rules, Span
from crewpay.operators import shares as sh
from crewpay.plans.attendance import roster_of, write_daily_roster
from crewpay.plans.crediting import credit_transactions
from crewpay.sources import Tables
from crewpay.sources.store import overwrite_partitions

SHARE_TABLE_COLUMNS = ["store_id", "station_id", "role_id", "employee_id", "share", "status", "is_rest", "is_present"]


def close_day(
    spark: SparkSession,
    base: str,
    sales_orders: DataFrame,
    day: dt.date,
    out: str,
    now: dt.datetime,
    rules: Rules = RULES,
) -> dict[str, DataFrame]:
    """Seed the day's roster, rebalance its crews and credit its facts.

    Writes ``roster`` (store-days added once), ``shares`` (the day's
    partition replaced) and the crediting run's ``facts``, ``assignments``
    and ``log`` under ``out``; returns the day's slice of each table."""
    t = Tables(spark, base)
    span = Span(day, day)
    roster = write_daily_roster(spark, roster_of(t, span, rules), f"{out}/roster").filter(
        F.col("work_date") == F.lit(day)
    )
    vacant = sh.vacant_roles(t.role_shares, sh.station_staff_from_positions(t.positions, t.role_shares))
    shares = sh.rebalance_chain(roster, t.role_shares, vacant, rules=rules)
    overwrite_partitions(shares.select(*SHARE_TABLE_COLUMNS, "work_date"), f"{out}/shares", ["work_date"])
    stored = spark.read.parquet(f"{out}/shares")
    assignments = credit_transactions(spark, t, sales_orders, day, now, f"{out}/crediting", rules, stored)
    return {
        "roster": roster,
        "shares": stored.filter(F.col("work_date") == F.lit(day)),
        "assignments": assignments.filter(F.col("txn_date") == F.lit(day)),
    }
