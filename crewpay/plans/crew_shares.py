"""Jobs that rebalance crew shares.

A crew is (store, station, work date). Shares move between members for
absences, vacant catalogue roles and extra support, then each crew's
active present total is moved to 100. Every step truncates to five
decimals, so the steps are applied one by one, each as a window over the
crew on a roster partitioned by crew once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN, Span
from crewpay.operators import roster as ro
from crewpay.operators import shares as sh
from crewpay.plans.attendance import (
    LATE_PUNCH_RESTATEMENT_SQL,
    ROSTER_CTES,
    ROSTER_REBUILD_LIVE_SQL,
    replace_store_days,
    restate_store_days,
    roster_of,
)
from crewpay.plans.calendar import OPEN, SPAN_END, SPAN_START
from crewpay.session import work_dir
from crewpay.sources import Tables
from crewpay.sources.store import read_if_exists, write_table

SHARE_COLUMNS = ["store_id", "station_id", "role_id", "work_date", "employee_id", "share"]
RESTATED_COLUMNS = [
    "store_id", "station_id", "role_id", "work_date", "employee_id", "status", "is_present", "share", "is_restated",
]
# Statuses whose holders supply the charged share of a duplicated role.
SUPPORT_SHARE_STATUSES = ("0", "2", "4")


def _vacant(t: Tables) -> DataFrame:
    return sh.vacant_roles(t.role_shares, sh.station_staff_from_positions(t.positions, t.role_shares))


def catalogue_share_reset(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue shares restored on the roster after the absence step."""
    t = Tables(spark, base)
    moved = sh.redistribute_absent(roster_of(t))
    return sh.reset_shares(moved, t.role_shares).select(*SHARE_COLUMNS)


def redistribute_absent(spark: SparkSession, base: str) -> DataFrame:
    """Real absentees' shares split among the crew's active present rows."""
    return sh.redistribute_absent(roster_of(Tables(spark, base))).select(*SHARE_COLUMNS)


def vacant_roles(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue roles with a share and nobody staffed on them."""
    return _vacant(Tables(spark, base))


def redistribute_vacant(spark: SparkSession, base: str) -> DataFrame:
    """Vacant roles' shares split among those present in the crew."""
    t = Tables(spark, base)
    return sh.redistribute_vacant(roster_of(t), _vacant(t)).select(*SHARE_COLUMNS)


def adjust_extra_support(spark: SparkSession, base: str) -> DataFrame:
    """Extra support charged to the crew; crews whose duplicated role has
    conflicting shares are written to a report and left out."""
    t = Tables(spark, base)
    roster = roster_of(t)
    conflicts = sh.support_conflicts(roster, SUPPORT_SHARE_STATUSES)
    write_table(conflicts, work_dir(spark, "support_conflicts"))
    return sh.adjust_extra_support(roster, t.role_shares, share_statuses=SUPPORT_SHARE_STATUSES).select(
        *SHARE_COLUMNS
    )


def normalize_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each crew's active present total moved to 100; absentees zeroed."""
    return sh.normalize_shares(roster_of(Tables(spark, base))).select(*SHARE_COLUMNS)


def balance_undistributed(spark: SparkSession, base: str) -> DataFrame:
    """Rows that recorded changes put in an undistributed status, reset to the
    catalogue and balanced to 100."""
    t = Tables(spark, base)
    roster = ro.apply_statuses(roster_of(t), t.roster_statuses)
    return sh.balance_undistributed(roster, t.role_shares).select(*SHARE_COLUMNS, "status")


def daily_share_rebalance(spark: SparkSession, base: str) -> DataFrame:
    """Every crew of every day: absences, vacancies, support, normalisation."""
    t = Tables(spark, base)
    return sh.rebalance_chain(roster_of(t), t.role_shares, _vacant(t), share_statuses=SUPPORT_SHARE_STATUSES)


def support_conflict_report(spark: SparkSession, base: str) -> DataFrame:
    """Crews whose duplicated role is held at different shares, so the
    support charge is ambiguous and the crew is left out of that step."""
    return sh.support_conflicts(roster_of(Tables(spark, base)), SUPPORT_SHARE_STATUSES)


def crew_share_totals(spark: SparkSession, base: str) -> DataFrame:
    """After the daily rebalance, each crew's active present total, head
    count and distance from 100, to find crews whose shares do not add up
    (nobody present, negative steps, truncation remainders)."""
    t = Tables(spark, base)
    rebalanced = sh.rebalance_chain(roster_of(t), t.role_shares, _vacant(t), share_statuses=SUPPORT_SHARE_STATUSES)
    takes = F.col("status").isin(*SUPPORT_SHARE_STATUSES) & (F.col("is_present") == F.lit(True))
    return (
        rebalanced.groupBy("store_id", "station_id", "work_date")
        .agg(
            F.sum(F.when(takes, F.col("share"))).cast("decimal(12,5)").alias("present_total"),
            F.count_if(takes).alias("n_present"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("gap_to_100", (F.lit(100) - F.coalesce(F.col("present_total"), F.lit(0))).cast("decimal(12,5)"))
    )


def write_timely_roster(spark: SparkSession, t: Tables, path: str, span: Span) -> None:
    """Write the roster of the span at ``path`` as it was known when each day was
    closed: with recorded statuses, and presence and shares from the clock readings
    that arrived on time."""
    feed = ro.timely_feed(t.punch_feed)
    roster = ro.daily_roster(t.role_shares, t.positions, t.rest_days, feed, span)
    roster = ro.apply_statuses(roster, t.roster_statuses)
    shared = sh.rebalance_chain(roster, t.role_shares, _vacant(t), share_statuses=SUPPORT_SHARE_STATUSES)
    write_table(shared.withColumn("is_restated", F.lit(False)), path, ["work_date"])


def attendance_restatement_run(
    spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, state: str | None = None
) -> DataFrame:
    """Apply late clock readings to the stored roster.

    The roster lies under ``state`` (a new folder by default) and is first written
    as it was known on time. Store-days with an employee known only from late
    readings are rebuilt from all readings, and their crews' shares follow; all
    others keep their rows, statuses and shares. A second run changes nothing. As in
    the daily rebalance, crews with an ambiguous support share are left out."""
    t = Tables(spark, base)
    path = f"{state or work_dir(spark, 'shared_roster')}/roster"
    if read_if_exists(spark, path) is None:
        write_timely_roster(spark, t, path, span)
    late = ro.late_punches(t.punch_feed).filter(F.col("work_date").between(F.lit(span.start), F.lit(span.end)))
    restated = restate_store_days(t, late).withColumn("is_restated", F.lit(True))
    replace_store_days(spark, path, restated, late)
    return spark.read.parquet(path).select(*RESTATED_COLUMNS)


def backfill_scope(stores: DataFrame, stations: tuple[int, ...], first: dt.date, last: dt.date) -> DataFrame:
    """The (store, station, date) grid of a backfill, built by exploding
    literal arrays against the store list."""
    return stores.select(
        "store_id",
        F.explode(F.array(*[F.lit(s) for s in stations])).alias("station_id"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("work_date"),
    )


# Stations of the two backfill blocks: regular stations and campaign stations.
BACKFILL_STATIONS = (1, 2, 3, 4, 5)


def share_backfill(
    spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, stations: tuple[int, ...] = BACKFILL_STATIONS
) -> DataFrame:
    """Recompute shares over a grid of stores, stations and past dates in the
    order reset, absence, vacancy, support, normalisation; crews outside the
    grid keep theirs."""
    t = Tables(spark, base)
    scope = backfill_scope(t.role_shares.select("store_id").distinct(), stations, span.start, span.end)
    return sh.rebalance_chain(
        roster_of(t, span),
        t.role_shares,
        _vacant(t),
        scope=scope,
        share_statuses=SUPPORT_SHARE_STATUSES,
        reset_first=True,
    )


# --- reference SQL -------------------------------------------------------------

# The roster with shares in integer units of 0.00001 and the row flags.
_UNITS = f"""
WITH {ROSTER_CTES},
u AS (
  SELECT *, CAST(share * 100000 AS BIGINT) AS su, status IN ('0', '2', '4') AS active,
    contains(employee_id, 'C') AS placeholder
  FROM daily_roster)
"""


def units_to_share_sql(expr: str) -> str:
    return f"CAST(CAST(({expr}) AS DOUBLE) / 100000 AS DECIMAL(10,5))"


REDISTRIBUTE_ABSENT_SQL = _UNITS + f""",
c AS (
  SELECT store_id, station_id, work_date,
    sum(su) FILTER (WHERE active AND is_present = false AND NOT placeholder AND share <> 0) AS d,
    count(*) FILTER (WHERE active AND is_present = false AND NOT placeholder AND share <> 0) AS donors,
    count(*) FILTER (WHERE active AND is_present) AS n
  FROM u GROUP BY store_id, station_id, work_date)
SELECT u.store_id, u.station_id, u.role_id, u.work_date, u.employee_id,
  CASE WHEN u.active AND u.is_present AND c.donors > 0 AND c.n > 0
       THEN {units_to_share_sql('u.su + c.d // c.n')} ELSE u.share END AS share
FROM u JOIN c USING (store_id, station_id, work_date)
"""

CATALOGUE_SHARE_RESET_SQL = f"""
WITH {ROSTER_CTES}
SELECT r.store_id, r.station_id, r.role_id, r.work_date, r.employee_id, coalesce(c.share, r.share) AS share
FROM daily_roster r LEFT JOIN cat c USING (store_id, station_id, role_id)
"""

# Station staff stand-in: current positions with a payee at every station of their role.
VACANT_ROLES_SQL = f"""
WITH staff AS (
  SELECT DISTINCT p.store_id, s.station_id, p.role_id
  FROM positions p JOIN role_shares s ON s.store_id = p.store_id AND s.role_id = p.role_id
  WHERE p.removed_date = {OPEN} AND p.is_last AND p.payee_id IS NOT NULL)
SELECT DISTINCT r.store_id, r.station_id, r.role_id, r.share
FROM role_shares r
WHERE r.share <> 0 AND NOT EXISTS (
  SELECT 1 FROM staff s WHERE s.store_id = r.store_id AND s.station_id = r.station_id AND s.role_id = r.role_id)
"""

REDISTRIBUTE_VACANT_SQL = _UNITS + f""",
v AS (SELECT store_id, station_id, sum(CAST(share * 100000 AS BIGINT)) AS vu FROM ({VACANT_ROLES_SQL}) x
      GROUP BY store_id, station_id),
c AS (SELECT store_id, station_id, work_date, count(*) FILTER (WHERE active AND is_present) AS n
      FROM u GROUP BY store_id, station_id, work_date)
SELECT u.store_id, u.station_id, u.role_id, u.work_date, u.employee_id,
  CASE WHEN u.is_present AND v.vu > 0 AND c.n > 0
       THEN {units_to_share_sql('(u.su * c.n + v.vu) // c.n')} ELSE u.share END AS share
FROM u JOIN c USING (store_id, station_id, work_date) LEFT JOIN v USING (store_id, station_id)
"""

ADJUST_EXTRA_SUPPORT_SQL = _UNITS + """,
rs AS (
  SELECT store_id, station_id, work_date, role_id,
    count(*) FILTER (WHERE is_present) AS np,
    max(share) FILTER (WHERE is_present AND status IN ('0', '2', '4')) AS pmax,
    min(share) FILTER (WHERE is_present AND status IN ('0', '2', '4')) AS pmin
  FROM u GROUP BY store_id, station_id, work_date, role_id),
c AS (
  SELECT store_id, station_id, work_date,
    count(*) FILTER (WHERE np >= 2) AS k,
    max(pmax) FILTER (WHERE np >= 2) AS p,
    bool_or(np >= 2 AND pmax <> pmin) AS conflict
  FROM rs GROUP BY store_id, station_id, work_date),
m AS (SELECT store_id, station_id, work_date, count(*) FILTER (WHERE is_present) AS m
      FROM u GROUP BY store_id, station_id, work_date)
SELECT u.store_id, u.station_id, u.role_id, u.work_date, u.employee_id,
  CASE WHEN c.k = 1 AND u.is_present
         THEN CASE WHEN c.p IS NULL THEN NULL
                   ELSE CAST(CAST((u.su * 10 - CAST(c.p * 1000000 AS BIGINT) // m.m) // 10 AS DOUBLE) / 100000
                             AS DECIMAL(10,5)) END
       WHEN c.k = 2 THEN coalesce(cat.share, u.share)
       ELSE u.share END AS share
FROM u JOIN c USING (store_id, station_id, work_date) JOIN m USING (store_id, station_id, work_date)
LEFT JOIN cat USING (store_id, station_id, role_id)
WHERE NOT (c.k = 1 AND coalesce(c.conflict, false))
"""

NORMALIZE_SHARES_SQL = _UNITS + f""",
c AS (
  SELECT store_id, station_id, work_date,
    sum(su) FILTER (WHERE active AND is_present) AS s,
    count(*) FILTER (WHERE active AND is_present) AS n
  FROM u GROUP BY store_id, station_id, work_date)
SELECT u.store_id, u.station_id, u.role_id, u.work_date, u.employee_id,
  CASE WHEN u.active AND u.is_present AND c.n > 0 THEN {units_to_share_sql('(u.su * c.n + 10000000 - c.s) // c.n')}
       WHEN u.is_present = false AND u.status IN ('0', '1', '2', '3', '4') THEN CAST(0 AS DECIMAL(10,5))
       ELSE u.share END AS share
FROM u JOIN c USING (store_id, station_id, work_date)
"""



def _chain_sql(reset_first: bool, stations: tuple[int, ...] | None, units: str = _UNITS) -> str:
    """The daily chain in SQL, shares in integer units: (reset,) absences,
    vacancies, extra support, normalisation; crews whose station is not in
    ``stations`` keep their shares."""
    in_scope = "true" if stations is None else f"u.station_id IN ({', '.join(str(s) for s in stations)})"
    start = "CAST(coalesce(cat.share, u.share) * 100000 AS BIGINT)" if reset_first else "u.su"
    return units + f""",
s0 AS (
  SELECT u.*, {in_scope} AS scoped, {start} AS u0
  FROM u LEFT JOIN cat USING (store_id, station_id, role_id)),
c AS (
  SELECT store_id, station_id, work_date,
    sum(u0) FILTER (WHERE active AND is_present = false AND NOT placeholder AND u0 <> 0) AS d,
    count(*) FILTER (WHERE active AND is_present = false AND NOT placeholder AND u0 <> 0) AS donors,
    count(*) FILTER (WHERE active AND is_present) AS n,
    count(*) FILTER (WHERE is_present) AS m
  FROM s0 GROUP BY store_id, station_id, work_date),
v AS (SELECT store_id, station_id, sum(CAST(share * 100000 AS BIGINT)) AS vu FROM ({VACANT_ROLES_SQL}) x
      GROUP BY store_id, station_id),
s1 AS (
  SELECT s0.*, c.n, c.m,
    CASE WHEN active AND is_present AND c.donors > 0 AND c.n > 0 THEN u0 + c.d // c.n ELSE u0 END AS u1
  FROM s0 JOIN c USING (store_id, station_id, work_date)),
s2 AS (
  SELECT s1.*, CASE WHEN is_present AND v.vu > 0 AND n > 0 THEN (u1 * n + v.vu) // n ELSE u1 END AS u2
  FROM s1 LEFT JOIN v USING (store_id, station_id)),
rs AS (
  SELECT store_id, station_id, work_date, role_id,
    count(*) FILTER (WHERE is_present) AS np,
    max(u2) FILTER (WHERE is_present AND status IN ('0', '2', '4')) AS pmax,
    min(u2) FILTER (WHERE is_present AND status IN ('0', '2', '4')) AS pmin
  FROM s2 GROUP BY store_id, station_id, work_date, role_id),
k AS (
  SELECT store_id, station_id, work_date,
    count(*) FILTER (WHERE np >= 2) AS k, max(pmax) FILTER (WHERE np >= 2) AS p,
    coalesce(bool_or(np >= 2 AND pmax <> pmin), false) AS conflict
  FROM rs GROUP BY store_id, station_id, work_date),
s3 AS (
  SELECT s2.*, k.k, k.conflict,
    CASE WHEN k.k = 1 AND is_present THEN (u2 * 10 - (k.p * 10) // m) // 10
         WHEN k.k = 2 THEN coalesce(CAST(cat.share * 100000 AS BIGINT), u2)
         ELSE u2 END AS u3
  FROM s2 JOIN k USING (store_id, station_id, work_date)
  LEFT JOIN cat USING (store_id, station_id, role_id)),
t AS (
  SELECT store_id, station_id, work_date, sum(u3) FILTER (WHERE active AND is_present) AS s
  FROM s3 GROUP BY store_id, station_id, work_date),
s4 AS (
  SELECT s3.*,
    CASE WHEN active AND is_present AND n > 0 THEN (u3 * n + 10000000 - t.s) // n
         WHEN is_present = false AND status IN ('0', '1', '2', '3', '4') THEN 0
         ELSE u3 END AS u4
  FROM s3 JOIN t USING (store_id, station_id, work_date)),
chained AS (
  SELECT store_id, station_id, role_id, work_date, employee_id,
    CASE WHEN scoped THEN {units_to_share_sql('u4')} ELSE share END AS share,
    status, is_rest, is_present, active
  FROM s4 WHERE NOT (scoped AND k = 1 AND conflict))
"""


DAILY_SHARE_REBALANCE_SQL = _chain_sql(False, None) + """
SELECT store_id, station_id, role_id, work_date, employee_id, share, status, is_rest, is_present FROM chained
"""

SHARE_BACKFILL_SQL = _chain_sql(True, BACKFILL_STATIONS) + """
SELECT store_id, station_id, role_id, work_date, employee_id, share, status, is_rest, is_present FROM chained
"""

CREW_SHARE_TOTALS_SQL = _chain_sql(False, None) + """
SELECT store_id, station_id, work_date,
  CAST(sum(share) FILTER (WHERE active AND is_present) AS DECIMAL(12,5)) AS present_total,
  count(*) FILTER (WHERE active AND is_present) AS n_present,
  count(*) AS n_rows,
  CAST(100 - coalesce(sum(share) FILTER (WHERE active AND is_present), 0) AS DECIMAL(12,5)) AS gap_to_100
FROM chained GROUP BY store_id, station_id, work_date
"""

_LAST_STATUS_SQL = """
SELECT store_id, station_id, work_date, employee_id, arg_max(status, change_id) AS changed
FROM roster_statuses GROUP BY ALL
"""

# Presence as known on time, and late store-days as they are rebuilt.
_TIMELY_CTES = ROSTER_CTES.replace(
    "AND punch_date IS NOT NULL),",
    "AND punch_date IS NOT NULL\n    AND received_at < CAST(punch_date + INTERVAL 2 DAY AS TIMESTAMP)),",
)
_RESTATED_UNITS = f"""
WITH {_TIMELY_CTES},
late AS (SELECT DISTINCT store_id, work_date FROM ({LATE_PUNCH_RESTATEMENT_SQL}) x
         WHERE work_date BETWEEN {SPAN_START} AND {SPAN_END}),
merged AS (
  SELECT r.* REPLACE (coalesce(c.changed, r.status) AS status)
  FROM daily_roster r LEFT JOIN ({_LAST_STATUS_SQL}) c USING (store_id, station_id, work_date, employee_id)
  WHERE (r.store_id, r.work_date) NOT IN (SELECT (store_id, work_date) FROM late)
  UNION ALL BY NAME
  SELECT b.* FROM ({ROSTER_REBUILD_LIVE_SQL}) b SEMI JOIN late USING (store_id, work_date)),
u AS (
  SELECT *, CAST(share * 100000 AS BIGINT) AS su, status IN ('0', '2', '4') AS active,
    contains(employee_id, 'C') AS placeholder
  FROM merged)
"""

ATTENDANCE_RESTATEMENT_RUN_SQL = _chain_sql(False, None, _RESTATED_UNITS) + """
SELECT store_id, station_id, role_id, work_date, employee_id, status, is_present, share,
  EXISTS (SELECT 1 FROM late l WHERE l.store_id = chained.store_id AND l.work_date = chained.work_date) AS is_restated
FROM chained
"""

BALANCE_UNDISTRIBUTED_SQL = _UNITS.replace(
    "FROM daily_roster)",
    f"""FROM (SELECT r.* REPLACE (coalesce(c.changed, r.status) AS status)
        FROM daily_roster r LEFT JOIN ({_LAST_STATUS_SQL}) c USING (store_id, station_id, work_date, employee_id)) x)""",
) + f""",
r AS (
  SELECT u.*, u.status IN ('5', '7', '9') AS und,
    CASE WHEN u.status IN ('5', '7', '9') AND cat.share IS NOT NULL THEN CAST(cat.share * 100000 AS BIGINT)
         ELSE u.su END AS u0
  FROM u LEFT JOIN cat USING (store_id, station_id, role_id)),
c AS (
  SELECT store_id, station_id, work_date, sum(u0) FILTER (WHERE und) AS s, count(*) FILTER (WHERE und) AS n
  FROM r GROUP BY store_id, station_id, work_date)
SELECT r.store_id, r.station_id, r.role_id, r.work_date, r.employee_id,
  CASE WHEN und AND c.n > 0 THEN {units_to_share_sql('(u0 * c.n + 10000000 - c.s) // c.n')}
       WHEN und THEN {units_to_share_sql('u0')}
       ELSE r.share END AS share,
  r.status
FROM r JOIN c USING (store_id, station_id, work_date)
"""

SUPPORT_CONFLICT_REPORT_SQL = _UNITS + """,
rs AS (
  SELECT store_id, station_id, work_date, role_id,
    count(*) FILTER (WHERE is_present) AS np,
    max(share) FILTER (WHERE is_present AND status IN ('0', '2', '4')) AS pmax,
    min(share) FILTER (WHERE is_present AND status IN ('0', '2', '4')) AS pmin
  FROM u GROUP BY store_id, station_id, work_date, role_id),
k AS (
  SELECT store_id, station_id, work_date, count(*) FILTER (WHERE np >= 2) AS k,
    coalesce(bool_or(np >= 2 AND pmax <> pmin), false) AS conflict
  FROM rs GROUP BY store_id, station_id, work_date)
SELECT rs.store_id, rs.station_id, rs.work_date, rs.role_id, rs.pmin AS lowest_share, rs.pmax AS highest_share
FROM rs JOIN k USING (store_id, station_id, work_date)
WHERE k.k = 1 AND k.conflict AND rs.np >= 2
"""
