"""Jobs that build the payroll extracts from the host's deposits.

The load extract sums the latest run's eligible deposits per employee,
store, station and code; the cancellation extract lists what to cancel;
the no-plan extract sends unsummed lines for employees without an
incentive plan. Each extract takes the next export id from the export
ledger and names its file after the run clock and the period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN, OPEN_DATE, RULES, WEEK_PERIOD, Rules, Span
from crewpay.operators import payroll as pr
from crewpay.plans.attendance import CLASSIFY_DAYS_SQL, classify_days
from crewpay.plans.calendar import OPEN, SPAN_END, SPAN_START
from crewpay.session import work_dir
from crewpay.sources import Tables
from crewpay.sources.store import kept_aside, overwrite_partitions, read_if_exists, write_table

# Clock of the export runs, used in file names and history stamps.
EXPORT_CLOCK = dt.datetime(2024, 4, 1, 6, 30, 0)
# The load extract covers the week period in force on this date.
LOAD_PERIOD_DATE = dt.date(2024, 3, 15)
# Origin and user written on cancellation rows.
CANCEL_ORIGIN = "CANCELACION"
CANCEL_USER = "SYSTEM"
# The kinds of exports in the order in which a week's are made, and those that
# are recorded in the ledger.
KINDS = ("load", "no_plan", "cancellation")
RECORDED_KINDS = ("load", "cancellation")
# Clock of the weekly cycle of all three.
CYCLE_CLOCK = dt.datetime(2024, 4, 1, 6, 0, 0)


def _eligible(t: Tables, rules: Rules = RULES) -> DataFrame:
    return pr.eligible_deposits(t.deposits, t.positions, t.periods, t.role_shares, rules)


def latest_run_deposits(spark: SparkSession, base: str) -> DataFrame:
    """Deposits of each period's highest run."""
    return pr.latest_run_deposits(Tables(spark, base).deposits).select(*pr.DEPOSIT_COLUMNS)


def eligible_deposits(spark: SparkSession, base: str) -> DataFrame:
    """Latest-run commission deposits with position, period and station."""
    return _eligible(Tables(spark, base)).select(*pr.ELIGIBLE_COLUMNS)


def _lines(spark: SparkSession, base: str, codes: tuple[str, ...]) -> DataFrame:
    eligible = pr.eligible_by_flag(_eligible(Tables(spark, base)))
    return pr.payroll_lines(eligible, codes).select(*pr.LINE_COLUMNS)


def payroll_amount_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load lines of the amount-only codes."""
    return _lines(spark, base, RULES.amount_codes)


def payroll_unit_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load lines of the amount-and-units codes."""
    return _lines(spark, base, RULES.unit_codes)


def payroll_swapped_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load lines of the codes that send units as the amount."""
    return _lines(spark, base, RULES.swapped_codes)


def payroll_new_hire_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load lines of new hires not yet eligible (a rule kept off by
    default in the load extract)."""
    t = Tables(spark, base)
    eligible = _eligible(t).join(pr.new_hire_positions(t.deposits), ["position_id", "period_id"], "left_semi")
    return pr.payroll_lines(eligible).select(*pr.LINE_COLUMNS)


def payroll_undistributed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of undistributed sales (a rule kept off by default)."""
    return pr.undistributed_lines(_eligible(Tables(spark, base))).select(*pr.LINE_COLUMNS)


def positions_without_plan(spark: SparkSession, base: str) -> DataFrame:
    """Current positions whose title carries no incentive plan."""
    return pr.positions_without_plan(Tables(spark, base).positions)


def last_deposits_in_week(spark: SparkSession, base: str, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Each unplanned position's deposits of its latest period per week."""
    t = Tables(spark, base)
    return pr.last_deposits_in_week(t.deposits, t.positions, t.periods, span)


# --- exports ---------------------------------------------------------------------


def export_name(prefix: Column, now: dt.datetime, period_start: Column, export_id: Column) -> Column:
    """``<prefix>_<yyyyMMdd_HHmmss>_<d-6>_<d>_<export id>.txt``."""
    return F.concat(
        prefix,
        F.lit(f"_{now.strftime('%Y%m%d_%H%M%S')}_"),
        F.date_format(F.date_sub(period_start, 6), "yyyyMMdd"),
        F.lit("_"),
        F.date_format(period_start, "yyyyMMdd"),
        F.lit("_"),
        export_id.cast("string"),
        F.lit(".txt"),
    )


def export_requests(lines: DataFrame, kind: str) -> DataFrame:
    """One export of a kind for each period of ``lines(period_id, sent_on)``."""
    return lines.select("period_id", "sent_on").distinct().withColumn("kind", F.lit(kind))


def allocate_exports(
    ledger: DataFrame | None, requests: DataFrame, now: dt.datetime, rules: Rules = RULES
) -> DataFrame:
    """Export ids and file names for ``requests(period_id, sent_on, kind)``.

    Exports are made in date order, and for one date in the order of KINDS. Each
    takes the largest recorded id plus one; those of a kind that isn't recorded
    leave the id to the next. There are a few rows per period, so the ordered window
    runs on a small table."""
    prefixes = dict(zip(KINDS, (rules.load_prefix, rules.no_plan_prefix, rules.cancel_prefix), strict=True))
    place, prefix = F.lit(None).cast("int"), F.lit(None).cast("string")
    for n, kind in enumerate(KINDS):
        place = F.when(F.col("kind") == kind, n).otherwise(place)
        prefix = F.when(F.col("kind") == kind, prefixes[kind]).otherwise(prefix)
    recorded = F.col("kind").isin(*RECORDED_KINDS)
    earlier = Window.orderBy("sent_on", "period_id", place).rowsBetween(Window.unboundedPreceding, -1)
    export_id = pr.next_export_id(ledger) + F.coalesce(F.sum(recorded.cast("bigint")).over(earlier), F.lit(0))
    return (
        requests.select("period_id", "sent_on", "kind", recorded.alias("is_recorded"), export_id.alias("export_id"))
        .withColumn("file_name", export_name(prefix, now, F.col("sent_on"), F.col("export_id")))
    )


def append_ledger(exports: DataFrame, ledger_path: str) -> None:
    """Record the exports of the recorded kinds."""
    write_table(exports.filter("is_recorded").select("export_id", "file_name"), ledger_path, mode="append")


def export_lines(lines: DataFrame, exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines in the 16-column extract layout, one export per period, with
    the period's row count, file name and the e-mail of the run's user on every
    row, and each code's description as the run used it."""
    counts = lines.groupBy("period_id").agg(F.count(F.lit(1)).cast("int").alias("row_count"))
    ctx = exports.join(counts, "period_id").join(pr.run_texts(runs), "period_id", "left")
    # One context row per period: bounded by the calendar, so broadcast.
    j = lines.join(F.broadcast(ctx.drop("sent_on")), "period_id")
    return j.select(
        F.col("export_id").cast("string").alias("export_id"),
        "employee_id",
        "code",
        F.lit("0").alias("fixed"),
        F.col("amount").cast("string").alias("amount"),
        F.col("param_num2").cast("string").alias("param_num2"),
        F.lit("0").alias("param_num3"),
        F.date_format("sent_on", "yyyy-MM-dd").alias("sent_on"),
        F.lit("").alias("param_date2"),
        pr.code_text(F.col("code"), F.col("code_texts")).alias("description"),
        "batch_label",
        F.lit("").alias("param_str3"),
        F.lit("").alias("param_str4"),
        "row_count",
        "email",
        "file_name",
    )


def history_lines(lines: DataFrame, exports: DataFrame, runs: DataFrame, moved_at: dt.datetime) -> DataFrame:
    """Lines as appended to the payroll history, state '1'."""
    ctx = exports.select("period_id", "export_id").join(pr.run_texts(runs), "period_id", "left")
    j = lines.join(F.broadcast(ctx), "period_id")
    return j.select(
        F.col("export_id").cast("string").alias("export_id"),
        F.date_format("sent_on", "yyyyMMdd").alias("period"),
        "employee_id",
        "store_code",
        "station_id",
        "code",
        F.lit("0").alias("fixed"),
        F.col("amount").cast("string").alias("amount"),
        F.col("param_num2").cast("string").alias("param_num2"),
        F.lit("0").alias("param_num3"),
        F.date_format("sent_on", "yyyy-MM-dd").alias("sent_on"),
        F.lit("").alias("param_date2"),
        pr.code_text(F.col("code"), F.col("code_texts")).alias("description"),
        "batch_label",
        F.lit("").alias("param_str3"),
        F.lit("").alias("param_str4"),
        F.lit("1").alias("state"),
        F.lit(moved_at).cast("timestamp_ntz").alias("moved_at"),
    )


def cancellation_table(lines: DataFrame, exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines to cancel as payroll reads them, each period's with its export."""
    ctx = exports.drop("sent_on").join(pr.run_texts(runs), "period_id", "left")
    return lines.join(F.broadcast(ctx), "period_id").select(
        "export_id",
        "file_name",
        "row_count",
        F.lit(CANCEL_ORIGIN).alias("origin"),
        F.lit(CANCEL_USER).alias("user_id"),
        "employee_id",
        "code",
        "sent_on",
        pr.code_text(F.col("code"), F.col("code_texts")).alias("description"),
        "period_id",
    )


def write_history(rows: DataFrame, path: str) -> None:
    """Add history rows partitioned by export id. A rerun of an export that
    did not reach the ledger takes the same id and replaces its own
    partition, so the history never holds an export twice."""
    overwrite_partitions(rows, path, ["export_id"])


def write_extract(df: DataFrame, path: str, sep: str = "|") -> None:
    """The extracts as headerless delimited text, empty strings kept empty, each
    in a folder with its file name. An extract of the same name is replaced."""
    (
        df.withColumn("extract", F.col("file_name"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract")
        .option("sep", sep)
        .option("header", "false")
        .option("emptyValue", "")
        .csv(path)
    )


def load_lines(t: Tables, rules: Rules = RULES) -> DataFrame:
    """All load lines of the latest runs' eligible deposits."""
    return pr.payroll_lines(pr.eligible_by_flag(_eligible(t, rules)), rules=rules)


def payroll_export_file(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Every period's load lines formatted as the text extract and appended
    to the payroll history under ``state`` (a new folder by default); returns the
    formatted rows."""
    t = Tables(spark, base)
    root = state or work_dir(spark, "payroll_export")
    lines = kept_aside(load_lines(t), "load_lines")
    ledger = read_if_exists(spark, f"{root}/ledger")
    exports = allocate_exports(ledger, export_requests(lines, "load"), EXPORT_CLOCK)
    write_history(history_lines(lines, exports, t.runs, EXPORT_CLOCK), f"{root}/history")
    return export_lines(lines, exports, t.runs)


def week_in_force(periods: DataFrame, on: dt.date) -> DataFrame:
    return periods.filter(
        (F.col("period_type") == WEEK_PERIOD)
        & (F.col("removed_date") == F.lit(OPEN_DATE))
        & (F.col("start_date") <= F.lit(on))
        & (F.lit(on) < F.col("end_date"))
    ).select("period_id")


def run_load_extract(spark: SparkSession, t: Tables, on: dt.date, root: str, now: dt.datetime) -> DataFrame:
    """The load extract of the week in force on ``on``: lines, text file,
    history, and the export registered last in the ledger."""
    lines = kept_aside(load_lines(t).join(week_in_force(t.periods, on), "period_id", "left_semi"), "load_lines")
    ledger_path = f"{root}/ledger"
    exports = kept_aside(
        allocate_exports(read_if_exists(spark, ledger_path), export_requests(lines, "load"), now), "exports"
    )
    formatted = export_lines(lines, exports, t.runs)
    write_extract(formatted, f"{root}/extract")
    write_history(history_lines(lines, exports, t.runs, now), f"{root}/history")
    append_ledger(exports, ledger_path)
    return formatted


def payroll_load_extract(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The load extract for one week, written with history and ledger under
    ``state`` (a new folder by default)."""
    root = state or work_dir(spark, "payroll_load")
    return run_load_extract(spark, Tables(spark, base), LOAD_PERIOD_DATE, root, EXPORT_CLOCK)


def live_weeks(periods: DataFrame, span: Span) -> DataFrame:
    """``(period_id, sent_on)`` of the live weeks that start in the span."""
    return periods.filter(
        (F.col("period_type") == WEEK_PERIOD)
        & (F.col("removed_date") == F.lit(OPEN_DATE))
        & F.col("start_date").between(F.lit(span.start), F.lit(span.end))
    ).select("period_id", F.col("start_date").alias("sent_on"))


def export_registration(
    spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, state: str | None = None
) -> DataFrame:
    """Register one export per live week of the span in the ledger under ``state``
    (a new folder by default) and return the ledger: dense ids, file names built from each week's start."""
    weeks = live_weeks(Tables(spark, base).periods, span)
    ledger_path = f"{state or work_dir(spark, 'export_ledger')}/ledger"
    exports = allocate_exports(read_if_exists(spark, ledger_path), export_requests(weeks, "load"), EXPORT_CLOCK)
    append_ledger(exports, ledger_path)
    return spark.read.parquet(ledger_path)


def payroll_cancellation_extract(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Per week, the lines to cancel with the week's row count; each week's
    extract takes the next export id of the ledger under ``state`` (a new folder by
    default), the cancellation table is overwritten and the payroll history is
    left alone."""
    t = Tables(spark, base)
    root = state or work_dir(spark, "payroll_cancel")
    lines = kept_aside(pr.cancellation_lines(t.deposits, t.positions, t.periods), "cancellation_lines")
    ledger_path = f"{root}/ledger"
    exports = kept_aside(
        allocate_exports(read_if_exists(spark, ledger_path), export_requests(lines, "cancellation"), EXPORT_CLOCK),
        "exports",
    )
    write_table(cancellation_table(lines, exports, t.runs), f"{root}/cancellations", mode="overwrite")
    append_ledger(exports, ledger_path)
    return lines.select("period_id", "employee_id", "code", "sent_on", "row_count")


def dated_no_plan_lines(t: Tables, span: Span) -> DataFrame:
    """No-plan lines with the period and date of their week. Their layout has no
    batch label."""
    lines = pr.no_plan_lines(t.deposits, t.positions, t.periods, span)
    weeks = live_weeks(t.periods, span).withColumnRenamed("period_id", "week_period_id")
    dated = lines.join(F.broadcast(weeks), "week_period_id").withColumn("batch_label", F.lit(""))
    return dated.withColumnRenamed("week_period_id", "period_id")


def no_plan_extract(
    spark: SparkSession, base: str, span: Span = DEFAULT_SPAN, state: str | None = None
) -> DataFrame:
    """Unsummed lines for employees without a plan, per week. The extract
    is written with row count and file name; the export id is taken from
    the ledger under ``state`` (a new folder by default) but not recorded there."""
    t = Tables(spark, base)
    root = state or work_dir(spark, "no_plan")
    lines = kept_aside(dated_no_plan_lines(t, span), "no_plan_lines")
    exports = allocate_exports(read_if_exists(spark, f"{root}/ledger"), export_requests(lines, "no_plan"), EXPORT_CLOCK)
    write_extract(export_lines(lines, exports, t.runs), f"{root}/no_plan_extract")
    return lines.select(
        F.col("period_id").alias("week_period_id"), "employee_id", "code", "amount", "param_num2", "station_id"
    )


def weekly_export_cycle(
    spark: SparkSession,
    base: str,
    span: Span = DEFAULT_SPAN,
    state: str | None = None,
    now: dt.datetime = CYCLE_CLOCK,
) -> DataFrame:
    """All three extracts of every week with deposits, on one export ledger.

    Writes, under ``state`` (a new folder by default), the load and no-plan
    extracts, the table of cancellations, the payroll history of the load lines and,
    last, the ledger: a run that stops before that is repeated with the same ids.
    Another run on the same folder continues the ids. Returns one row for each week
    and kind. Every step covers all weeks, so the number of jobs doesn't grow with
    them."""
    t = Tables(spark, base)
    root = state or work_dir(spark, "exports")
    ledger_path = f"{root}/ledger"
    weeks = live_weeks(t.periods, span).join(t.deposits, "period_id", "left_semi").distinct()
    lines = {
        "load": load_lines(t),
        "no_plan": dated_no_plan_lines(t, span),
        "cancellation": pr.cancellation_lines(t.deposits, t.positions, t.periods),
    }
    lines = {kind: kept_aside(df.join(F.broadcast(weeks), ["period_id", "sent_on"], "left_semi"), kind) for kind, df in lines.items()}
    requests = weeks.withColumn("kind", F.explode(F.array(*map(F.lit, KINDS))))
    exports = kept_aside(allocate_exports(read_if_exists(spark, ledger_path), requests, now), "exports")
    own = {kind: exports.filter(F.col("kind") == kind) for kind in KINDS}
    write_extract(export_lines(lines["load"], own["load"], t.runs), f"{root}/extract")
    write_extract(export_lines(lines["no_plan"], own["no_plan"], t.runs), f"{root}/no_plan_extract")
    write_table(cancellation_table(lines["cancellation"], own["cancellation"], t.runs), f"{root}/cancellations")
    write_history(history_lines(lines["load"], own["load"], t.runs, now), f"{root}/history")
    append_ledger(exports, ledger_path)
    counts = [df.groupBy("period_id").count().withColumn("kind", F.lit(kind)) for kind, df in lines.items()]
    counted = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return exports.join(F.broadcast(counted), ["period_id", "kind"], "left").select(
        "period_id",
        "kind",
        "export_id",
        "is_recorded",
        F.coalesce("count", F.lit(0)).cast("int").alias("row_count"),
        "file_name",
    )


# --- reviews of the extracts -----------------------------------------------------


def rounding_mode_impact(spark: SparkSession, base: str) -> DataFrame:
    """Each load line as it is and as rounding half up would make it."""
    lines = pr.rounding_impact(pr.eligible_by_flag(_eligible(Tables(spark, base))))
    return lines.drop("sent_on")


def payroll_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What the load sends and the cancellation cancels, per week, employee and
    code: a line that is cancelled but not sent stands out."""
    t = Tables(spark, base)
    key = ["period_id", "employee_id", "code"]
    sent = load_lines(t).groupBy(*key).agg(F.count("*").alias("_lines"), F.sum("amount").alias("sent_amount"))
    cancelled = pr.cancellation_lines(t.deposits, t.positions, t.periods).select(*key, F.lit(True).alias("_cancelled"))
    return sent.join(cancelled, key, "full").select(
        *key,
        F.col("_lines").isNotNull().alias("is_sent"),
        F.col("_cancelled").isNotNull().alias("is_cancelled"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.col("sent_amount").cast("decimal(22,2)").alias("sent_amount"),
    )


def weekly_pay_statement(spark: SparkSession, base: str, rules: Rules = RULES) -> DataFrame:
    """Per week and employee, the money that the load extract sends next to the
    days worked, missed and otherwise accounted for."""
    t = Tables(spark, base)
    money = F.when(F.col("code").isin(*rules.swapped_codes), F.col("param_num2")).otherwise(F.col("amount"))
    paid = load_lines(t, rules).groupBy("period_id", "employee_id").agg(
        F.sum(money).cast("decimal(22,2)").alias("paid"), F.countDistinct("code").alias("n_codes")
    )
    # A day belongs to few periods: the calendar is small and broadcast.
    days = t.periods.filter(F.col("removed_date") == F.lit(OPEN_DATE)).select(
        "period_id", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("work_date")
    )
    weeks = days.join(F.broadcast(t.deposits.select("period_id").distinct()), "period_id", "left_semi")
    label = F.col("label")
    other = ~label.isin(rules.attendance_label, rules.absence_label, rules.not_applicable_label)
    counted = (
        classify_days(spark, base)
        .join(F.broadcast(weeks), "work_date")
        .groupBy("period_id", "employee_id")
        .agg(
            F.count_if(label == rules.attendance_label).alias("n_worked"),
            F.count_if(label == rules.absence_label).alias("n_missed"),
            F.count_if(other).alias("n_other"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_worked", "n_missed", "n_other")]
    return paid.join(counted, ["period_id", "employee_id"], "left").select(
        "period_id", "employee_id", "paid", "n_codes", *counts
    )


# --- reference SQL -------------------------------------------------------------


def q2_sql(expr: str, precision: int = 12) -> str:
    return f"CAST(CAST(trunc(({expr}) * 100) AS DECIMAL(20,0)) * 0.01 AS DECIMAL({precision},2))"


GROUPS = "('COMISION_ROJA', 'COMISION_AZUL', 'COMISION_EXPRESS', 'COMISION_CITYCLUB')"
AMOUNT = "('P0139', 'P0162', 'P0316')"
_UNITS = "('P0161', 'P0163')"
SWAPPED = "('P0167', 'P0168', 'P0177')"
ALL_CODES = "('P0139', 'P0162', 'P0316', 'P0161', 'P0163', 'P0167', 'P0168', 'P0177')"

LATEST_RUN_DEPOSITS_SQL = """
SELECT d.* FROM deposits d
JOIN (SELECT period_id, max(run_id) AS run_id FROM deposits GROUP BY period_id) m USING (period_id, run_id)
"""

ELIGIBLE_CTES = f"""
latest AS ({LATEST_RUN_DEPOSITS_SQL}),
el AS (
  SELECT l.deposit_id, l.period_id, l.run_id, p.start_date AS sent_on, l.position_id, ps.employee_id,
    ps.store_code, rs.station_id, l.code, l.earning_group, l.value, l.units, l.new_hire, l.eligibility,
    lpad(substring(trim(p.name), 16, 2), 4, '0') AS period_code
  FROM latest l
  JOIN periods p ON p.period_id = l.period_id AND p.removed_date = {OPEN}
  JOIN positions ps ON ps.position_id = l.position_id AND ps.removed_date = {OPEN}
    AND ps.start_date <= p.start_date AND p.start_date < ps.end_date
  JOIN (SELECT DISTINCT store_id, role_id, station_id FROM role_shares) rs
    ON rs.store_id = ps.store_id AND rs.role_id = ps.role_id
  WHERE l.earning_group IN {GROUPS})
"""

ELIGIBLE_DEPOSITS_SQL = f"""
WITH {ELIGIBLE_CTES}
SELECT deposit_id, period_id, run_id, sent_on, position_id, employee_id, store_code, station_id, code,
  earning_group, value, units, new_hire, eligibility FROM el
"""


def half_up_sql(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(12,2))"


def lines_sql(where: str, q2_sql: Callable[[str], str] = q2_sql) -> str:
    return f"""
WITH {ELIGIBLE_CTES},
items AS (
  SELECT DISTINCT period_id, sent_on, employee_id, trim(store_code) AS store_code, station_id, code, period_code,
    CASE WHEN code IN {SWAPPED} THEN {q2_sql('units')} ELSE {q2_sql('value')} END AS item_amount,
    CASE WHEN code IN {AMOUNT} THEN CAST(0 AS DECIMAL(12,2))
         WHEN code IN {_UNITS} THEN {q2_sql('units')} ELSE {q2_sql('value')} END AS item_param
  FROM el
  WHERE code IN {ALL_CODES} AND (code NOT IN {SWAPPED} OR value > 0) AND {where})
SELECT period_id, sent_on, employee_id, store_code, station_id, code,
  CAST(sum(item_amount) AS DECIMAL(12,2)) AS amount, CAST(sum(item_param) AS DECIMAL(12,2)) AS param_num2,
  'COM-' || CASE WHEN length(store_code) < 4 THEN lpad(store_code, 4, '0') ELSE store_code END || '-' ||
    period_code || '-' || CAST(station_id AS VARCHAR) || '-' || strftime(sent_on, '%d/%m/%Y') AS batch_label
FROM items
GROUP BY period_id, sent_on, employee_id, store_code, station_id, code, period_code
"""


PAYROLL_AMOUNT_LINES_SQL = lines_sql(f"eligibility >= 1 AND code IN {AMOUNT}")
PAYROLL_UNIT_LINES_SQL = lines_sql(f"eligibility >= 1 AND code IN {_UNITS}")
PAYROLL_SWAPPED_LINES_SQL = lines_sql(f"eligibility >= 1 AND code IN {SWAPPED}")
PAYROLL_NEW_HIRE_LINES_SQL = lines_sql(
    "(position_id, period_id) IN (SELECT position_id, period_id FROM latest WHERE eligibility = 0 AND new_hire = 1)"
)

PAYROLL_UNDISTRIBUTED_LINES_SQL = f"""
WITH {ELIGIBLE_CTES},
items AS (
  SELECT DISTINCT period_id, sent_on, employee_id, trim(store_code) AS store_code, station_id, code,
    {q2_sql('units')} AS amount, {q2_sql('value')} AS param_num2, period_code
  FROM el WHERE code = 'P0166' AND value > 1)
SELECT period_id, sent_on, employee_id, store_code, station_id, code, amount, param_num2,
  'COM-' || CASE WHEN length(store_code) < 4 THEN lpad(store_code, 4, '0') ELSE store_code END || '-' ||
    period_code || '-' || CAST(station_id AS VARCHAR) || '-' || strftime(sent_on, '%d/%m/%Y') AS batch_label
FROM items
"""

POSITIONS_WITHOUT_PLAN_SQL = f"""
SELECT DISTINCT position_id, employee_id, title_id FROM positions
WHERE removed_date = {OPEN} AND is_last AND plan_id IS NULL
"""

_WEEK_CTES = f"""
wk AS (SELECT period_id AS week_period_id, start_date AS ws, end_date AS we FROM periods
       WHERE period_type = 'week' AND removed_date = {OPEN} AND start_date BETWEEN {SPAN_START} AND {SPAN_END}),
win AS (SELECT w.week_period_id, p.period_id FROM wk w
        JOIN periods p ON p.removed_date = {OPEN} AND p.start_date BETWEEN w.ws AND w.we),
unplanned AS (SELECT DISTINCT position_id FROM ({POSITIONS_WITHOUT_PLAN_SQL}) u),
cand AS (SELECT win.week_period_id, d.* FROM deposits d JOIN unplanned USING (position_id) JOIN win USING (period_id)),
last_deps AS (
  SELECT * FROM cand c
  WHERE period_id = (SELECT max(period_id) FROM cand c2
                     WHERE c2.position_id = c.position_id AND c2.week_period_id = c.week_period_id))
"""

LAST_DEPOSITS_IN_WEEK_SQL = f"""
WITH {_WEEK_CTES}
SELECT week_period_id, deposit_id, position_id, period_id, run_id, code, value, units FROM last_deps
"""

NO_PLAN_EXTRACT_SQL = f"""
WITH {_WEEK_CTES},
people AS (SELECT DISTINCT position_id, employee_id FROM ({POSITIONS_WITHOUT_PLAN_SQL}) u),
rows_ AS (
  SELECT DISTINCT l.week_period_id, p.employee_id, l.code, l.value, l.units
  FROM last_deps l JOIN people p USING (position_id) WHERE l.code IN {ALL_CODES})
SELECT week_period_id, employee_id, code, {q2_sql('value')} AS amount,
  CASE WHEN code IN {AMOUNT} THEN CAST(0 AS DECIMAL(6,2)) ELSE {q2_sql('units', 6)} END AS param_num2,
  1 AS station_id
FROM rows_
"""

PAYROLL_CANCELLATION_EXTRACT_SQL = f"""
WITH latest AS ({LATEST_RUN_DEPOSITS_SQL}),
wk AS (SELECT period_id, start_date AS sent_on FROM periods WHERE period_type = 'week' AND removed_date = {OPEN}),
lines AS (
  SELECT DISTINCT l.period_id, ps.employee_id, l.code, w.sent_on
  FROM latest l JOIN wk w USING (period_id)
  JOIN positions ps ON ps.position_id = l.position_id AND ps.removed_date = {OPEN}
    AND ps.start_date <= w.sent_on AND w.sent_on < ps.end_date
  WHERE l.earning_group IN {GROUPS} AND l.code IN {ALL_CODES})
SELECT period_id, employee_id, code, sent_on, CAST(count(*) OVER (PARTITION BY period_id) AS INTEGER) AS row_count
FROM lines
"""

_CLOCK = "20240401_063000"


def _file_name_sql(prefix: str, sent_on: str, export_id: str) -> str:
    return (
        f"'{prefix}_{_CLOCK}_' || strftime({sent_on} - INTERVAL 6 DAY, '%Y%m%d') || '_' || "
        f"strftime({sent_on}, '%Y%m%d') || '_' || CAST({export_id} AS VARCHAR) || '.txt'"
    )


EXPORT_REGISTRATION_SQL = f"""
WITH weeks AS (
  SELECT period_id, start_date AS sent_on, row_number() OVER (ORDER BY start_date, period_id) AS export_id
  FROM periods WHERE period_type = 'week' AND removed_date = {OPEN} AND start_date BETWEEN {SPAN_START} AND {SPAN_END})
SELECT CAST(export_id AS BIGINT) AS export_id, {_file_name_sql('CARGAINC', 'sent_on', 'export_id')} AS file_name
FROM weeks
"""


def _extract_sql(where_period: str) -> str:
    return f"""
WITH l AS (SELECT * FROM ({lines_sql('eligibility >= 1')}) x WHERE {where_period}),
ex AS (SELECT period_id, sent_on, row_number() OVER (ORDER BY sent_on, period_id) AS export_id
       FROM (SELECT DISTINCT period_id, sent_on FROM l) p),
cnt AS (SELECT period_id, CAST(count(*) AS INTEGER) AS row_count FROM l GROUP BY period_id),
run AS (SELECT period_id, arg_max(user_emails, run_id) AS emails, arg_max(codes, run_id) AS codes FROM runs GROUP BY period_id),
emails AS (SELECT period_id, min(v.email) AS email FROM (SELECT period_id, unnest(emails) AS v FROM run) e
           WHERE v.removed_date = {OPEN} GROUP BY period_id),
texts AS (SELECT period_id, v.code AS code, min(v.description) AS description
          FROM (SELECT period_id, unnest(codes) AS v FROM run) c WHERE v.removed_date = {OPEN} GROUP BY ALL)
SELECT CAST(ex.export_id AS VARCHAR) AS export_id, l.employee_id, l.code, '0' AS fixed,
  CAST(l.amount AS VARCHAR) AS amount, CAST(l.param_num2 AS VARCHAR) AS param_num2, '0' AS param_num3,
  strftime(l.sent_on, '%Y-%m-%d') AS sent_on, '' AS param_date2, coalesce(texts.description, l.code) AS description, l.batch_label,
  '' AS param_str3, '' AS param_str4, cnt.row_count, emails.email,
  {_file_name_sql('CARGAINC', 'ex.sent_on', 'ex.export_id')} AS file_name
FROM l JOIN ex USING (period_id) JOIN cnt USING (period_id) LEFT JOIN emails USING (period_id)
LEFT JOIN texts ON texts.period_id = l.period_id AND texts.code = l.code
"""


PAYROLL_EXPORT_FILE_SQL = _extract_sql("true")
PAYROLL_LOAD_EXTRACT_SQL = _extract_sql(
    f"period_id IN (SELECT period_id FROM periods WHERE period_type = 'week' AND removed_date = {OPEN} "
    "AND start_date <= DATE '2024-03-15' AND DATE '2024-03-15' < end_date)"
)

WEEKLY_EXPORT_CYCLE_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT period_id, start_date AS sent_on FROM periods
  WHERE period_type = 'week' AND removed_date = {OPEN} AND start_date BETWEEN {SPAN_START} AND {SPAN_END}
    AND period_id IN (SELECT period_id FROM deposits)),
kinds(kind, place, prefix, is_recorded) AS (
  VALUES ('load', 1, 'CARGAINC', true), ('no_plan', 2, 'DATASPLAN', false), ('cancellation', 3, 'CANCELAINC', true)),
counts AS (
  SELECT period_id, 'load' AS kind, count(*) AS n FROM ({lines_sql('eligibility >= 1')}) GROUP BY ALL
  UNION ALL SELECT week_period_id, 'no_plan', count(*) FROM ({NO_PLAN_EXTRACT_SQL}) GROUP BY ALL
  UNION ALL SELECT period_id, 'cancellation', count(*) FROM ({PAYROLL_CANCELLATION_EXTRACT_SQL}) GROUP BY ALL),
exports AS (
  SELECT *, 1 + coalesce(sum(CAST(is_recorded AS INTEGER)) OVER (
    ORDER BY sent_on, period_id, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS export_id
  FROM weeks CROSS JOIN kinds)
SELECT period_id, kind, CAST(export_id AS BIGINT) AS export_id, is_recorded, CAST(coalesce(n, 0) AS INTEGER) AS row_count,
  prefix || '_20240401_060000_' || strftime(sent_on - INTERVAL 6 DAY, '%Y%m%d') || '_' || strftime(sent_on, '%Y%m%d')
    || '_' || CAST(CAST(export_id AS BIGINT) AS VARCHAR) || '.txt' AS file_name
FROM exports LEFT JOIN counts USING (period_id, kind)
"""

ROUNDING_MODE_IMPACT_SQL = f"""
SELECT period_id, employee_id, store_code, station_id, code, l.amount, l.param_num2,
  h.amount AS amount_half_up, h.param_num2 AS param_num2_half_up
FROM ({lines_sql('eligibility >= 1')}) l
FULL JOIN ({lines_sql('eligibility >= 1', half_up_sql)}) h USING (period_id, employee_id, store_code, station_id, code)
"""

PAYROLL_RECONCILIATION_SQL = f"""
WITH sent AS (
  SELECT period_id, employee_id, code, count(*) AS n, sum(amount) AS total
  FROM ({lines_sql('eligibility >= 1')}) GROUP BY ALL),
cancelled AS (SELECT period_id, employee_id, code, true AS hit FROM ({PAYROLL_CANCELLATION_EXTRACT_SQL}) c)
SELECT period_id, employee_id, code, n IS NOT NULL AS is_sent, hit IS NOT NULL AS is_cancelled,
  coalesce(n, 0) AS n_lines, CAST(total AS DECIMAL(22,2)) AS sent_amount
FROM sent FULL JOIN cancelled USING (period_id, employee_id, code)
"""

WEEKLY_PAY_STATEMENT_SQL = f"""
WITH paid AS (
  SELECT period_id, employee_id, count(DISTINCT code) AS n_codes,
    CAST(sum(CASE WHEN code IN {SWAPPED} THEN param_num2 ELSE amount END) AS DECIMAL(22,2)) AS paid
  FROM ({lines_sql('eligibility >= 1')}) GROUP BY ALL),
days AS ({CLASSIFY_DAYS_SQL})
SELECT p.period_id, p.employee_id, p.paid, p.n_codes,
  count(*) FILTER (WHERE d.label = 'ASISTENCIA') AS n_worked, count(*) FILTER (WHERE d.label = 'FALTA') AS n_missed,
  count(*) FILTER (WHERE d.label NOT IN ('ASISTENCIA', 'FALTA', 'NO APLICA')) AS n_other
FROM paid p JOIN periods w ON w.period_id = p.period_id AND w.removed_date = {OPEN}
LEFT JOIN days d ON d.employee_id = p.employee_id AND w.start_date <= d.work_date AND d.work_date < w.end_date
GROUP BY ALL
"""
