"""Jobs over the calendar and the versioned dimensions.

Each job reads the tables of one folder and returns a DataFrame. The SQL
constants state the same results in plain SQL over tables of the same
names (DuckDB dialect); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewpay.config import DEFAULT_SPAN, Span
from crewpay.operators import dimensions as dims
from crewpay.sources import Tables

SPAN_START = "DATE '2024-01-01'"
SPAN_END = "DATE '2024-03-31'"
OPEN = "DATE '2200-01-01'"

# Dates of the default span, one row each.
SPAN_DATES_SQL = (
    "SELECT CAST(range AS DATE) AS work_date "
    f"FROM range({SPAN_START}, {SPAN_END} + INTERVAL 1 DAY, INTERVAL 1 DAY)"
)

# Trimmed text read as an INT when it is all digits.
def digits_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[0-9]+') THEN TRY_CAST(trim({expr}) AS INTEGER) END"


def typed_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Each fact row tagged as sale, production, transfer or shrinkage
    reading, with its store taken from the column that kind uses."""
    t = Tables(spark, base)
    return dims.typed_transactions(t.txns).select(
        "txn_id", "kind", "store_id", "txn_date", "product_id", "station", "value", "target", "unit_id"
    )


TYPED_TRANSACTIONS_SQL = f"""
SELECT txn_id,
  CASE event_type WHEN 'VENTA DIARIA' THEN 'sale' WHEN 'PRODUCCION DIARIA' THEN 'production'
    WHEN 'TRANSFERENCIA DIARIA' THEN 'transfer' WHEN 'MERMA' THEN 'shrinkage' END AS kind,
  CASE WHEN event_type IN ('VENTA DIARIA', 'PRODUCCION DIARIA', 'TRANSFERENCIA DIARIA')
         THEN TRY_CAST(line_number AS INTEGER)
       WHEN event_type = 'MERMA' THEN {digits_sql('store_code')} END AS store_id,
  txn_date, product_id, {digits_sql('station_id')} AS station, value,
  CASE WHEN event_type = 'MERMA' THEN target END AS target, unit_id
FROM txns
"""


def day_period_dates(spark: SparkSession, base: str) -> DataFrame:
    """The calendar date of each live day period; other periods get NULL."""
    return dims.day_period_dates(Tables(spark, base).periods)


DAY_PERIOD_DATES_SQL = f"""
SELECT period_id, CASE WHEN period_type = 'day' AND removed_date = {OPEN} THEN start_date END AS day_date
FROM periods
"""


def week_day_periods(spark: SparkSession, base: str) -> DataFrame:
    """Each live week with its live day periods, start to end inclusive."""
    return dims.week_day_periods(Tables(spark, base).periods)


WEEK_DAY_PERIODS_SQL = f"""
SELECT w.period_id AS week_period_id, d.period_id AS day_period_id, d.start_date AS day_date
FROM periods w JOIN periods d
  ON d.start_date BETWEEN w.start_date AND w.end_date
WHERE w.description = 'SEM' AND w.removed_date = {OPEN}
  AND d.description IS NULL AND d.period_type = 'day' AND d.removed_date = {OPEN}
"""

POSITION_OUT = "position_id, employee_id, store_id, role_id, payee_id, title_id, start_date, end_date"


def positions_live_daily(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """For each day of the span, the live position versions in force."""
    return dims.positions_as_of(Tables(spark, base).positions, span, "live")


POSITIONS_LIVE_DAILY_SQL = f"""
SELECT d.work_date, {', '.join('p.' + c.strip() for c in POSITION_OUT.split(','))}
FROM positions p JOIN ({SPAN_DATES_SQL}) d ON p.start_date <= d.work_date AND d.work_date < p.end_date
WHERE p.removed_date = {OPEN}
"""


def positions_current(spark: SparkSession, base: str) -> DataFrame:
    """The current position versions: live and flagged latest."""
    return dims.positions_as_of(Tables(spark, base).positions, DEFAULT_SPAN, "current")


POSITIONS_CURRENT_SQL = f"""
SELECT {POSITION_OUT} FROM positions WHERE removed_date = {OPEN} AND is_last
"""


def positions_roster_daily(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """For each day, the position versions the daily roster uses."""
    return dims.positions_as_of(Tables(spark, base).positions, span, "roster")


POSITIONS_ROSTER_CANDIDATES_SQL = f"""
SELECT DISTINCT {POSITION_OUT} FROM positions
WHERE end_date <> {OPEN} OR (is_last AND removed_date = {OPEN})
"""

POSITIONS_ROSTER_DAILY_SQL = f"""
SELECT d.work_date, {', '.join('c.' + c.strip() for c in POSITION_OUT.split(','))}
FROM ({POSITIONS_ROSTER_CANDIDATES_SQL}) c
JOIN ({SPAN_DATES_SQL}) d ON c.start_date <= d.work_date AND d.work_date < c.end_date
"""


def role_stations(spark: SparkSession, base: str) -> DataFrame:
    """The station of each role at each store, with the store's layout."""
    return dims.role_stations(Tables(spark, base).role_shares)


ROLE_STATIONS_SQL = """
SELECT store_id, role_id, station_id, min(layout_id) AS layout_id
FROM role_shares GROUP BY store_id, role_id, station_id
"""

# The store ids the selection job binds as a parameter.
SELECTED_STORES = (101, 102, 103)


def store_selection(spark: SparkSession, base: str, store_ids=SELECTED_STORES) -> DataFrame:
    """Stores chosen by a bound list of ids, with their layout."""
    return dims.select_stores(spark, Tables(spark, base).role_shares, store_ids)


STORE_SELECTION_SQL = """
SELECT DISTINCT store_id, layout_id FROM role_shares WHERE store_id IN (101, 102, 103)
"""


def period_context(spark: SparkSession, base: str) -> DataFrame:
    """Each payroll run of a live period: dates, period code, latest flag."""
    t = Tables(spark, base)
    return dims.period_context(t.deposits, t.periods)


PERIOD_CONTEXT_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, period_id FROM deposits),
latest AS (SELECT period_id, max(run_id) AS latest_run_id FROM deposits GROUP BY period_id)
SELECT r.run_id, r.period_id, p.start_date, p.end_date,
  lpad(substring(trim(p.name), 16, 2), 4, '0') AS period_code,
  r.run_id = l.latest_run_id AS is_latest
FROM runs r JOIN periods p ON p.period_id = r.period_id AND p.removed_date = {OPEN}
JOIN latest l ON l.period_id = r.period_id
"""
