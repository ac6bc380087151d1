"""Jobs that look for what pay and credits have missed.

They list deposits that no payroll line pays, payroll lines to correct after a week
was run again, and transactions that credit nobody, each with its reason; and they
add the credits that came too late for the daily runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN, Span
from crewpay.operators import crediting as cr
from crewpay.operators import payroll as pr
from crewpay.operators import roster as ro
from crewpay.plans import crediting as credit_jobs
from crewpay.plans import payroll as payroll_jobs
from crewpay.plans.attendance import roster_of
from crewpay.plans.calendar import OPEN, SPAN_END, SPAN_START, TYPED_TRANSACTIONS_SQL
from crewpay.session import work_dir
from crewpay.sources import Tables
from crewpay.sources.store import kept_aside, read_if_exists, write_table


def deposit_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether the payroll load pays each deposit and, if not, why."""
    t = Tables(spark, base)
    return pr.deposit_outcomes(t.deposits, t.positions, t.periods, t.role_shares).select(
        "deposit_id", "period_id", "position_id", "code", "value", "outcome"
    )


def payroll_rerun_correction(spark: SparkSession, base: str) -> DataFrame:
    """For weeks that were run again, the payroll lines to add, change or cancel so
    that payroll, loaded from the run before, matches the latest one."""
    t = Tables(spark, base)
    earlier = pr.superseded_deposits(t.deposits)
    # One row per period that was run again.
    again = F.broadcast(earlier.select("period_id").distinct())
    latest = t.deposits.join(again, "period_id", "left_semi")

    def lines(deposits: DataFrame) -> DataFrame:
        eligible = pr.eligible_deposits(deposits, t.positions, t.periods, t.role_shares)
        return pr.payroll_lines(pr.eligible_by_flag(eligible))

    return pr.line_corrections(lines(earlier), lines(latest))


def uncredited_transactions(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Transactions that credit nobody, each with the reason."""
    t = Tables(spark, base)
    return cr.uncredited_transactions(t.txns, t.product_factors, t.role_shares, roster_of(t, span), span)


def late_credit_catch_up(
    spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, state: str | None = None
) -> DataFrame:
    """Add the credits that the daily runs missed because facts or clock readings
    arrived late.

    The assignments lie under ``state`` (a new folder by default) and are first
    written as the runs of the days themselves gave them. Only missing credits are
    computed and appended; a second run adds none. Returns the added ones."""
    t = Tables(spark, base)
    path = f"{state or work_dir(spark, 'caught_up')}/assignments"
    if read_if_exists(spark, path) is None:
        known = ro.daily_roster(t.role_shares, t.positions, t.rest_days, ro.timely_feed(t.punch_feed), span)
        facts = t.txns.filter(cr.known_next_day())
        credits = cr.daily_assignments(facts, t.product_factors, known, span, role_shares=t.role_shares)
        write_table(credits, path, ["txn_date"])
    missed = cr.missed_credits(
        t.txns, t.product_factors, roster_of(t, span), ro.late_punches(t.punch_feed), t.role_shares, span
    )
    # Both kinds of missed credits are compared with the stored ones in one join.
    missed = kept_aside(missed, "missed_credits")
    key = ["txn_date", "txn_id", "employee_id"]
    added = kept_aside(missed.join(spark.read.parquet(path).select(*key), key, "left_anti"), "added_credits")
    write_table(added.drop("is_late_fact"), path, ["txn_date"], mode="append")
    return added.select("txn_id", "employee_id", "set_number", "txn_date", "is_late_fact")


# --- reference SQL -------------------------------------------------------------

_LINES = payroll_jobs.lines_sql("eligibility >= 1")

DEPOSIT_OUTCOMES_SQL = f"""
WITH {payroll_jobs.ELIGIBLE_CTES},
items AS (
  SELECT deposit_id, min(deposit_id) OVER (
    PARTITION BY period_id, employee_id, trim(store_code), station_id, code,
      CASE WHEN code IN {payroll_jobs.SWAPPED} THEN {payroll_jobs.q2_sql('units')} ELSE {payroll_jobs.q2_sql('value')} END,
      CASE WHEN code IN {payroll_jobs.AMOUNT} THEN 0 WHEN code IN {payroll_jobs.SWAPPED} THEN {payroll_jobs.q2_sql('value')}
        ELSE {payroll_jobs.q2_sql('units')} END) AS payer
  FROM el WHERE eligibility >= 1 AND code IN {payroll_jobs.ALL_CODES} AND (code NOT IN {payroll_jobs.SWAPPED} OR value > 0)),
held AS (
  SELECT d.deposit_id, count(rs.role_id) AS stations
  FROM deposits d JOIN periods p ON p.period_id = d.period_id AND p.removed_date = {OPEN}
  JOIN positions ps ON ps.position_id = d.position_id AND ps.removed_date = {OPEN}
    AND ps.start_date <= p.start_date AND p.start_date < ps.end_date
  LEFT JOIN role_shares rs ON rs.store_id = ps.store_id AND rs.role_id = ps.role_id
  GROUP BY ALL)
SELECT d.deposit_id, d.period_id, d.position_id, d.code, d.value,
  CASE WHEN d.deposit_id NOT IN (SELECT deposit_id FROM latest) THEN 'superseded'
    WHEN d.code NOT IN {payroll_jobs.ALL_CODES} THEN 'code'
    WHEN d.earning_group NOT IN {payroll_jobs.GROUPS} THEN 'group'
    WHEN d.period_id NOT IN (SELECT period_id FROM periods WHERE removed_date = {OPEN}) THEN 'period'
    WHEN h.stations IS NULL THEN 'position'
    WHEN h.stations = 0 THEN 'station'
    WHEN coalesce(d.eligibility, 0) < 1 THEN 'eligibility'
    WHEN d.code IN {payroll_jobs.SWAPPED} AND d.value <= 0 THEN 'value'
    WHEN d.deposit_id NOT IN (SELECT payer FROM items) THEN 'repeat'
    ELSE 'paid' END AS outcome
FROM deposits d LEFT JOIN held h USING (deposit_id)
"""

PAYROLL_RERUN_CORRECTION_SQL = f"""
WITH earlier AS (
  SELECT * FROM deposits d WHERE run_id < (SELECT max(run_id) FROM deposits m WHERE m.period_id = d.period_id)),
o AS ({_LINES.replace('FROM deposits', 'FROM earlier')}),
n AS (SELECT * FROM ({_LINES}) WHERE period_id IN (SELECT period_id FROM earlier))
SELECT period_id, employee_id, store_code, station_id, code,
  CASE WHEN o.amount IS NULL THEN 'add' WHEN n.amount IS NULL THEN 'cancel' ELSE 'change' END AS action,
  o.amount AS old_amount, n.amount AS new_amount, o.param_num2 AS old_param_num2, n.param_num2 AS new_param_num2
FROM o FULL JOIN n USING (period_id, employee_id, store_code, station_id, code)
WHERE o.amount IS DISTINCT FROM n.amount OR o.param_num2 IS DISTINCT FROM n.param_num2
"""

UNCREDITED_TRANSACTIONS_SQL = f"""
WITH typed AS ({TYPED_TRANSACTIONS_SQL}),
credited AS (SELECT DISTINCT txn_id FROM ({credit_jobs.DAILY_ASSIGNMENTS_SQL}))
SELECT t.txn_id, t.txn_date, f.event_type, t.store_id, t.product_id, t.value,
  CASE WHEN t.kind IS NULL THEN 'kind'
    WHEN t.store_id IS NULL OR t.store_id NOT IN (SELECT store_id FROM role_shares) THEN 'store'
    WHEN t.kind IN ('production', 'transfer') AND t.product_id IS NULL THEN 'product'
    WHEN t.kind <> 'shrinkage' AND t.product_id IS NOT NULL AND NOT (t.kind = 'sale' AND t.product_id = '9999999908026')
      AND NOT EXISTS (SELECT 1 FROM product_factors p WHERE p.store_id = t.store_id AND p.product_id = t.product_id)
      THEN 'station'
    ELSE 'attendance' END AS reason
FROM typed t JOIN txns f USING (txn_id)
WHERE t.unit_id = 4503599627370497 AND t.txn_date BETWEEN {SPAN_START} AND {SPAN_END}
  AND t.txn_id NOT IN (SELECT txn_id FROM credited)
"""

# The daily credits as the days' own runs gave them.
_TIMELY_CREDITS = credit_jobs.DAILY_ASSIGNMENTS_SQL.replace(
    "AND punch_date IS NOT NULL)",
    "AND punch_date IS NOT NULL AND received_at < CAST(punch_date + INTERVAL 2 DAY AS TIMESTAMP))",
).replace("f AS (SELECT * FROM txns WHERE", "f AS (SELECT * FROM txns WHERE modified_at < txn_date + INTERVAL 2 DAY AND")

LATE_CREDIT_CATCH_UP_SQL = f"""
SELECT c.txn_id, c.employee_id, c.set_number, c.txn_date, t.modified_at >= t.txn_date + INTERVAL 2 DAY AS is_late_fact
FROM ({credit_jobs.DAILY_ASSIGNMENTS_SQL}) c JOIN txns t USING (txn_id)
WHERE (c.txn_id, c.employee_id) NOT IN (SELECT (txn_id, employee_id) FROM ({_TIMELY_CREDITS}))
"""
