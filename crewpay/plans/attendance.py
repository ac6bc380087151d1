"""Jobs that build the daily roster and read the clock feed.

The roster is seeded for every date of the span from the role catalogue
and the positions in force; rest flags come from the rest schedule and
attendance from any valid clock reading. The punch history keeps the
feed's insert readings, and the quarantine keeps rows that cannot be
loaded, each with the first reason it fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN, RULES, Rules, Span
from crewpay.operators import roster as ro
from crewpay.operators import shares as sh
from crewpay.plans.calendar import OPEN, POSITIONS_ROSTER_CANDIDATES_SQL, SPAN_DATES_SQL, digits_sql
from crewpay.session import ensure_checkpoint_dir, work_dir
from crewpay.sources import Tables
from crewpay.sources.store import kept_aside, overwrite_partitions, read_if_exists, write_table

# The load date stamped on punch-history rows by the history load job.
LOAD_DATE = dt.date(2024, 4, 1)


# --- jobs ------------------------------------------------------------------


def roster_of(t: Tables, span: Span = DEFAULT_SPAN, rules: Rules = RULES) -> DataFrame:
    """The seeded daily roster of the folder's tables."""
    return ro.daily_roster(t.role_shares, t.positions, t.rest_days, t.punch_feed, span, rules)


def write_daily_roster(spark: SparkSession, roster: DataFrame, path: str) -> DataFrame:
    """Append the roster's store-days not yet at ``path`` (partitioned by
    work_date), so a rerun adds nothing, and return the table."""
    existing = read_if_exists(spark, path)
    fresh = ro.new_store_days(roster, existing)
    write_table(fresh, path, ["work_date"], mode="append")
    return spark.read.parquet(path).select(*ro.ROSTER_COLUMNS)


def daily_roster(spark: SparkSession, base: str) -> DataFrame:
    """Seed and write the roster for every date of the span."""
    roster = roster_of(Tables(spark, base))
    return write_daily_roster(spark, roster, work_dir(spark, "roster"))


def punch_history(feed: DataFrame, today: dt.date = LOAD_DATE, history: DataFrame | None = None) -> DataFrame:
    return ro.upsert_punches(history, feed, today)


def load_punch_history(spark: SparkSession, feed: DataFrame, history_path: str, quarantine_path: str,
                       today: dt.date = LOAD_DATE) -> DataFrame:
    """Quarantine the feed's invalid rows, then load its insert rows into the
    history at ``history_path``: rows sharing a loaded key are replaced.
    Loading the same feed again leaves the history unchanged."""
    write_table(ro.quarantine_punches(feed), quarantine_path, mode="append")
    current = read_if_exists(spark, history_path)
    if current is not None:
        # The next state is cut from the current one, which is overwritten:
        # materialise it in the shared checkpoint folder first so the write
        # does not read its own target.
        ensure_checkpoint_dir(spark)
        current = current.checkpoint(eager=True)
    nxt = ro.upsert_punches(current, feed, today)
    write_table(nxt, history_path, mode="overwrite")
    return spark.read.parquet(history_path).select(*ro.PUNCH_KEY, "load_date")


def punch_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Parse the clock feed, quarantine bad rows and load the history."""
    feed = Tables(spark, base).punch_feed
    root = work_dir(spark, "punches")
    return load_punch_history(spark, feed, f"{root}/history", f"{root}/quarantine")


def punch_feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows that cannot be loaded, with the first reason they fail,
    written to a quarantine table."""
    path = work_dir(spark, "quarantine")
    write_table(ro.quarantine_punches(Tables(spark, base).punch_feed), path)
    return spark.read.parquet(path).select(*ro.FEED_COLUMNS, "reason")


def rebuild_roster_table(
    spark: SparkSession, t: Tables, path: str, history: DataFrame, scope: DataFrame
) -> DataFrame:
    """Delete the scoped store-days of the roster table at ``path`` and
    insert their rebuilt rows."""
    rebuilt = ro.live_store_days(t.role_shares, t.positions, t.rest_days, history, scope)
    replace_store_days(spark, path, rebuilt, scope)
    return spark.read.parquet(path).select(*ro.ROSTER_COLUMNS)


def replace_store_days(spark: SparkSession, path: str, rows: DataFrame, scope: DataFrame) -> None:
    """Put ``rows`` in the place of the scoped store-days of the roster table at
    ``path``. Only the scoped dates' partitions are rewritten, from a copy kept
    aside; other dates are not touched."""
    scope = scope.select("store_id", "work_date").distinct()
    current = spark.read.parquet(path)
    dates = F.broadcast(scope.select("work_date").distinct())
    others = current.join(dates, "work_date", "left_semi").join(
        scope.hint("merge"), ["store_id", "work_date"], "left_anti"
    )
    overwrite_partitions(kept_aside(others.unionByName(rows), "store_days"), path, ["work_date"])


def roster_rebuild_live(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Rebuild every store-day of the span from live positions and the punch
    history: the seeded roster table is written, then its scoped store-days
    are deleted and the rebuilt rows inserted."""
    t = Tables(spark, base)
    path = work_dir(spark, "roster")
    write_daily_roster(spark, roster_of(t, span), path)
    history = ro.upsert_punches(None, t.punch_feed, LOAD_DATE)
    # The span's dates, one small row each, exploded against the store list.
    scope = t.role_shares.select("store_id").distinct().withColumn(
        "work_date", F.explode(F.sequence(F.lit(span.start), F.lit(span.end)))
    )
    return rebuild_roster_table(spark, t, path, history, scope)


def late_punch_restatement(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Employee-days known only from late clock readings. Their store-days
    are rebuilt and rebalanced, and the restated rows written."""
    t = Tables(spark, base)
    late = ro.late_punches(t.punch_feed)
    restated = restate_store_days(t, late)
    write_table(restated, work_dir(spark, "restated_roster"), ["work_date"])
    return late


def restate_store_days(t: Tables, late: DataFrame, span: Span | None = None) -> DataFrame:
    """The rebuilt and rebalanced roster rows of the store-days touched by
    late readings: of all of them, or of those inside ``span``."""
    if span is not None:
        late = late.filter(F.col("work_date").between(F.lit(span.start), F.lit(span.end)))
    history = ro.upsert_punches(None, t.punch_feed, LOAD_DATE)
    rebuilt = ro.live_store_days(t.role_shares, t.positions, t.rest_days, history, late)
    vacant = sh.vacant_roles(t.role_shares, sh.station_staff_from_positions(t.positions, t.role_shares))
    return sh.rebalance_chain(rebuilt, t.role_shares, vacant)


def crew_headcounts(spark: SparkSession, base: str) -> DataFrame:
    """Per crew and day: active present, present in any status, undistributed."""
    return ro.crew_headcounts(roster_of(Tables(spark, base)))


def duplicate_roles(spark: SparkSession, base: str) -> DataFrame:
    """Roles worked by two or more present people in a crew on a day."""
    return ro.duplicate_roles(roster_of(Tables(spark, base)))


def classify_days(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Label each employee and day of the span."""
    t = Tables(spark, base)
    return ro.classify_days(t.positions, t.holidays, t.leaves, roster_of(t, span), span)


def attendance_summary(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Per employee and month, how many days carry each day label (holiday,
    rest, vacation, disability, absence, not applicable, attendance)."""
    labelled = classify_days(spark, base, span)
    return (
        labelled.withColumn("month", F.trunc("work_date", "month"))
        .groupBy("employee_id", "month")
        .pivot("label", list(DAY_LABEL_COLUMNS))
        .count()
        .select(
            "employee_id",
            "month",
            *[F.coalesce(F.col(label), F.lit(0)).alias(name) for label, name in DAY_LABEL_COLUMNS.items()],
        )
    )


# Day labels and the summary column counting each.
DAY_LABEL_COLUMNS = {
    RULES.holiday_label: "holidays",
    RULES.rest_label: "rest_days",
    RULES.vacation_label: "vacation_days",
    RULES.disability_label: "disability_days",
    RULES.absence_label: "absences",
    RULES.not_applicable_label: "not_applicable",
    RULES.attendance_label: "attended",
}


# --- reference SQL -------------------------------------------------------------

# The clock feed with its parsed keys and first failing check.
PARSED_FEED_SQL = f"""
SELECT *,
  {digits_sql('store')} AS store_id,
  CASE WHEN length(trim(employee)) > 0 THEN trim(employee) END AS employee_id,
  CASE WHEN regexp_full_match(day, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(day, '%m/%d/%Y') AS DATE) END AS punch_date
FROM punch_feed
"""

# Common table expressions ending in daily_roster.
ROSTER_CTES = f"""
dates AS ({SPAN_DATES_SQL}),
cat AS (SELECT DISTINCT store_id, station_id, role_id, share FROM role_shares),
cand AS ({POSITIONS_ROSTER_CANDIDATES_SQL}),
holders AS (
  SELECT DISTINCT c.store_id, c.role_id, d.work_date, c.employee_id
  FROM cand c JOIN dates d ON c.start_date <= d.work_date AND d.work_date < c.end_date
  WHERE c.payee_id IS NOT NULL),
feed AS ({PARSED_FEED_SQL}),
present AS (
  SELECT DISTINCT store_id, employee_id, punch_date AS work_date FROM feed
  WHERE store_id IS NOT NULL AND employee_id IS NOT NULL AND punch_date IS NOT NULL),
rest AS (SELECT DISTINCT store_id, employee_id, rest_date AS work_date FROM rest_days),
seeded AS (
  SELECT c.store_id, c.station_id, c.role_id, d.work_date,
    COALESCE(h.employee_id, CAST(c.store_id AS VARCHAR) || CAST(c.station_id AS VARCHAR) || c.role_id
             || CAST(CAST(trunc(c.share) AS INTEGER) AS VARCHAR)) AS employee_id,
    c.share, '0' AS status
  FROM cat c CROSS JOIN dates d
  LEFT JOIN holders h ON h.store_id = c.store_id AND h.role_id = c.role_id AND h.work_date = d.work_date),
daily_roster AS (
  SELECT s.*, r.store_id IS NOT NULL AS is_rest, p.store_id IS NOT NULL AS is_present
  FROM seeded s
  LEFT JOIN rest r ON r.store_id = s.store_id AND r.employee_id = s.employee_id AND r.work_date = s.work_date
  LEFT JOIN present p ON p.store_id = s.store_id AND p.employee_id = s.employee_id AND p.work_date = s.work_date)
"""

DAILY_ROSTER_SQL = f"""
WITH {ROSTER_CTES}
SELECT store_id, station_id, role_id, work_date, employee_id, share, status, is_rest, is_present FROM daily_roster
"""

PUNCH_FEED_QUARANTINE_SQL = f"""
SELECT store, employee, day, reading_type, shift, action, received_at,
  CASE WHEN store_id IS NULL THEN 'store' WHEN employee_id IS NULL THEN 'employee' ELSE 'day' END AS reason
FROM ({PARSED_FEED_SQL}) f
WHERE store_id IS NULL OR employee_id IS NULL OR punch_date IS NULL
"""

PUNCH_HISTORY_LOAD_SQL = f"""
SELECT store_id, employee_id, punch_date, reading_type, shift, DATE '2024-04-01' AS load_date
FROM ({PARSED_FEED_SQL}) f
WHERE store_id IS NOT NULL AND employee_id IS NOT NULL AND punch_date IS NOT NULL AND action = 'INSERTAR'
"""

LATE_PUNCH_RESTATEMENT_SQL = f"""
SELECT store_id, employee_id, punch_date AS work_date, min(received_at) AS first_received_at,
  count(*) AS n_readings
FROM ({PARSED_FEED_SQL}) f
WHERE store_id IS NOT NULL AND employee_id IS NOT NULL AND punch_date IS NOT NULL
GROUP BY store_id, employee_id, punch_date
HAVING count(*) FILTER (WHERE received_at < CAST(punch_date + INTERVAL 2 DAY AS TIMESTAMP)) = 0
"""

ROSTER_REBUILD_LIVE_SQL = f"""
WITH {ROSTER_CTES},
live_holders AS (
  SELECT DISTINCT p.store_id, p.role_id, d.work_date, p.employee_id
  FROM positions p JOIN dates d ON p.start_date <= d.work_date AND d.work_date < p.end_date
  WHERE p.removed_date = {OPEN} AND p.payee_id IS NOT NULL),
punched AS (
  SELECT DISTINCT store_id, employee_id, punch_date AS work_date FROM feed
  WHERE store_id IS NOT NULL AND employee_id IS NOT NULL AND punch_date IS NOT NULL AND action = 'INSERTAR'),
rebuilt AS (
  SELECT c.store_id, c.station_id, c.role_id, d.work_date,
    COALESCE(h.employee_id, CAST(c.store_id AS VARCHAR) || CAST(c.station_id AS VARCHAR) || c.role_id
             || CAST(CAST(trunc(c.share) AS INTEGER) AS VARCHAR)) AS employee_id,
    c.share, '0' AS status
  FROM cat c CROSS JOIN dates d
  LEFT JOIN live_holders h ON h.store_id = c.store_id AND h.role_id = c.role_id AND h.work_date = d.work_date)
SELECT s.store_id, s.station_id, s.role_id, s.work_date, s.employee_id, s.share, s.status,
  r.store_id IS NOT NULL AS is_rest, p.store_id IS NOT NULL AS is_present
FROM rebuilt s
LEFT JOIN rest r ON r.store_id = s.store_id AND r.employee_id = s.employee_id AND r.work_date = s.work_date
LEFT JOIN punched p ON p.store_id = s.store_id AND p.employee_id = s.employee_id AND p.work_date = s.work_date
"""

CREW_HEADCOUNTS_SQL = f"""
WITH {ROSTER_CTES}
SELECT store_id, station_id, work_date,
  count(*) FILTER (WHERE status IN ('0', '2', '4') AND is_present) AS n,
  count(*) FILTER (WHERE is_present) AS n_support,
  count(*) FILTER (WHERE status IN ('5', '7', '9')) AS n_undist
FROM daily_roster GROUP BY store_id, station_id, work_date
"""

DUPLICATE_ROLES_SQL = f"""
WITH {ROSTER_CTES}
SELECT store_id, station_id, work_date, role_id, count(*) FILTER (WHERE is_present) AS n_present
FROM daily_roster GROUP BY store_id, station_id, work_date, role_id
HAVING count(*) FILTER (WHERE is_present) >= 2
"""

CLASSIFY_DAYS_SQL = f"""
WITH {ROSTER_CTES},
emp AS (SELECT DISTINCT employee_id FROM positions),
cur AS (SELECT DISTINCT employee_id, store_id FROM positions WHERE removed_date = {OPEN} AND is_last),
hol AS (SELECT DISTINCT c.employee_id, h.holiday_date AS work_date FROM cur c JOIN holidays h ON h.store_id = c.store_id),
lv AS (
  SELECT l.employee_id, d.work_date, min(l.leave_type) AS leave_type
  FROM leaves l JOIN dates d ON l.start_date <= d.work_date AND d.work_date <= l.end_date
  WHERE l.employee_id IN (SELECT employee_id FROM cur)
  GROUP BY l.employee_id, d.work_date),
att AS (
  SELECT employee_id, work_date, bool_or(is_rest) AS any_rest, bool_or(is_present) AS any_present, count(*) AS n_rows
  FROM daily_roster WHERE status IN ('0', '2', '4') GROUP BY employee_id, work_date),
j AS (
  SELECT e.employee_id, d.work_date, hol.employee_id IS NOT NULL AS is_holiday, lv.leave_type,
    (e.employee_id IN (SELECT employee_id FROM cur)) AND coalesce(att.any_rest, false) AS is_rest,
    att.any_present, att.n_rows
  FROM emp e CROSS JOIN dates d
  LEFT JOIN hol ON hol.employee_id = e.employee_id AND hol.work_date = d.work_date
  LEFT JOIN lv ON lv.employee_id = e.employee_id AND lv.work_date = d.work_date
  LEFT JOIN att ON att.employee_id = e.employee_id AND att.work_date = d.work_date)
SELECT employee_id, work_date,
  CASE WHEN is_holiday AND NOT is_rest AND leave_type IS NULL THEN 'FESTIVO'
       WHEN is_rest THEN 'DESCANSO'
       WHEN leave_type = 1 THEN 'VACACIONES'
       WHEN leave_type = 2 THEN 'INCAPACIDAD'
       WHEN n_rows > 0 AND NOT coalesce(any_present, false) THEN 'FALTA'
       WHEN n_rows IS NULL THEN 'NO APLICA'
       ELSE 'ASISTENCIA' END AS label
FROM j
"""

ATTENDANCE_SUMMARY_SQL = f"""
WITH labelled AS ({CLASSIFY_DAYS_SQL})
SELECT employee_id, date_trunc('month', work_date)::DATE AS month,
  count(*) FILTER (WHERE label = 'FESTIVO') AS holidays,
  count(*) FILTER (WHERE label = 'DESCANSO') AS rest_days,
  count(*) FILTER (WHERE label = 'VACACIONES') AS vacation_days,
  count(*) FILTER (WHERE label = 'INCAPACIDAD') AS disability_days,
  count(*) FILTER (WHERE label = 'FALTA') AS absences,
  count(*) FILTER (WHERE label = 'NO APLICA') AS not_applicable,
  count(*) FILTER (WHERE label = 'ASISTENCIA') AS attended
FROM labelled GROUP BY ALL
"""
