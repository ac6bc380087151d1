"""Jobs over change feeds: production-control history, the punch stream
and station staffing.

The batch history job applies the whole change feed at once; the stream
jobs read the feed files of a folder with Structured Streaming, keep their
progress in a checkpoint and can be stopped and restarted at any point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crewpay.operators import changes as ch
from crewpay.operators import dimensions as dims
from crewpay.plans.attendance import PARSED_FEED_SQL
from crewpay.session import ensure_checkpoint_dir, work_dir
from crewpay.sources import Tables
from crewpay.sources.store import read_if_exists, write_table
from crewpay.sources.tables import table_path
from crewpay.streaming.control import run_history_stream
from crewpay.streaming.punches import run_punch_stream


def control_history_batch(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of the whole change feed, written as a table."""
    history = ch.history_from_changes(ch.distinct_changes(Tables(spark, base).control_changes))
    path = work_dir(spark, "control_history")
    write_table(history, path)
    return spark.read.parquet(path).select(*ch.HISTORY_COLUMNS)


def history_from_inserts(spark: SparkSession, base: str) -> DataFrame:
    """Versions opened by inserted rows alone."""
    return ch.history_from_inserts(Tables(spark, base).control_changes)


def feed_path(base: str, name: str) -> str:
    """Where a stream finds the files of a table, be it one file or a folder of
    them, in any file system. A stream takes a single file only by a pattern."""
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def control_history_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The history kept by the streaming job over the folder's change feed. Another
    call with the same ``state`` folder goes on where the last one stopped."""
    root = state or work_dir(spark, "control_stream")
    return run_history_stream(spark, feed_path(base, "control_changes"), root).select(*ch.HISTORY_COLUMNS)


def punch_stream_merge(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The punch history kept by the streaming job over the folder's feed. Another
    call with the same ``state`` folder goes on where the last one stopped."""
    root = state or work_dir(spark, "punch_stream")
    return run_punch_stream(spark, feed_path(base, "punch_feed"), root)


def sync_station_staff(
    spark: SparkSession,
    employee_feed: DataFrame,
    role_shares: DataFrame,
    path: str,
    today: dt.date,
) -> DataFrame:
    """Apply an employee feed to the station staffing table at ``path``."""
    current = read_if_exists(spark, path)
    if current is not None:
        # Materialised before the table it was read from is overwritten.
        ensure_checkpoint_dir(spark)
        current = current.checkpoint(eager=True)
    nxt = ch.sync_station_staff(current, employee_feed, dims.role_stations(role_shares), today)
    write_table(nxt, path)
    return spark.read.parquet(path)


# The day on which the staffing job applies the employee feed.
SYNC_DATE = dt.date(2024, 4, 1)


def station_staff_sync(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The station staffing kept under ``state`` (a new folder by default) after
    the folder's employee feed."""
    t = Tables(spark, base)
    path = f"{state or work_dir(spark, 'staffing')}/station_staff"
    return sync_station_staff(spark, t.employee_feed, t.role_shares, path, SYNC_DATE)


# --- reference SQL -------------------------------------------------------------

_FIELDS = [
    "company_id",
    "store_id",
    "station_id",
    "production_date",
    "status",
    "created_date",
    "modified_date",
    "created_by",
    "modified_by",
]
_AFTER = ", ".join(f"after.{c} AS {c}" for c in _FIELDS)

CONTROL_HISTORY_BATCH_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM control_changes ORDER BY seq),
opens AS (
  SELECT seq, {_AFTER}, changed_at AS opened_at,
    CASE op WHEN 'I' THEN 'CREACIÓN' WHEN 'U' THEN 'ACTUALIZACIÓN' END AS action
  FROM ch WHERE op IN ('I', 'U')),
closes AS (
  SELECT seq AS close_seq, changed_at AS close_at, before.company_id AS k1, before.store_id AS k2,
    before.station_id AS k3, before.production_date AS k4
  FROM ch WHERE op = 'U')
SELECT o.seq, o.company_id, o.store_id, o.station_id, o.production_date, o.status, o.created_date,
  o.modified_date, o.created_by, o.modified_by, o.opened_at,
  (SELECT c.close_at FROM closes c
   WHERE c.k1 = o.company_id AND c.k2 = o.store_id AND c.k3 = o.station_id AND c.k4 = o.production_date
     AND c.close_seq > o.seq
   ORDER BY c.close_seq LIMIT 1) AS closed_at,
  o.action
FROM opens o
"""

CONTROL_HISTORY_STREAM_SQL = CONTROL_HISTORY_BATCH_SQL

HISTORY_FROM_INSERTS_SQL = f"""
SELECT seq, {_AFTER}, changed_at AS opened_at, CAST(NULL AS TIMESTAMP) AS closed_at, 'CREACIÓN' AS action
FROM control_changes WHERE op = 'I'
"""

PUNCH_STREAM_MERGE_SQL = f"""
SELECT store_id, employee_id, punch_date, reading_type, shift, CAST(max(received_at) AS DATE) AS load_date
FROM ({PARSED_FEED_SQL}) f
WHERE store_id IS NOT NULL AND employee_id IS NOT NULL AND punch_date IS NOT NULL AND action = 'INSERTAR'
GROUP BY store_id, employee_id, punch_date, reading_type, shift
"""

STATION_STAFF_SYNC_SQL = """
WITH per_key AS (
  SELECT store_id, employee_id, arg_max(role_id, seq) AS role_id, bool_or(payee_id IS NULL) AS no_payee
  FROM employee_feed GROUP BY store_id, employee_id)
SELECT p.store_id, p.employee_id, rs.station_id, p.role_id, DATE '2024-04-01' AS updated_on
FROM per_key p JOIN (SELECT DISTINCT store_id, role_id, station_id FROM role_shares) rs USING (store_id, role_id)
WHERE NOT p.no_payee
"""
