"""Daily roster and attendance.

The roster has one row per (store, station, role, work date, employee):
every holder of a catalogue role, or one vacancy placeholder when nobody
holds it, with the catalogue share, a status, and rest and attendance
flags. Attendance comes from the stores' clock feed, which arrives as raw
text and is validated here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewpay.config import RULES, Rules, Span
from crewpay.functions.columns import (
    digits_to_int,
    explode_days,
    explode_days_inclusive,
    in_time,
    parse_month_day_year,
    span_array,
)
from crewpay.operators.dimensions import (
    positions_current,
    positions_live,
    roster_candidate_filter,
)

ROSTER_COLUMNS = [
    "store_id",
    "station_id",
    "role_id",
    "work_date",
    "employee_id",
    "share",
    "status",
    "is_rest",
    "is_present",
]
CREW = ["store_id", "station_id", "work_date"]
PUNCH_KEY = ["store_id", "employee_id", "punch_date", "reading_type", "shift"]
FEED_COLUMNS = ["store", "employee", "day", "reading_type", "shift", "action", "received_at"]


# --- clock feed -----------------------------------------------------------


def parse_punch_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed keys and the first reason a feed row cannot be loaded
    (``store``, ``employee`` or ``day``; NULL when the row is valid)."""
    employee = F.trim(F.col("employee"))
    return (
        feed.withColumn("store_id", digits_to_int("store"))
        .withColumn("employee_id", F.when(F.length(employee) > 0, employee))
        .withColumn("punch_date", parse_month_day_year("day"))
        .withColumn(
            "reason",
            F.when(F.col("store_id").isNull(), "store")
            .when(F.col("employee_id").isNull(), "employee")
            .when(F.col("punch_date").isNull(), "day"),
        )
    )


def valid_punches(feed: DataFrame) -> DataFrame:
    return parse_punch_feed(feed).filter(F.col("reason").isNull())


def quarantine_punches(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be loaded, as received, with their reason."""
    return parse_punch_feed(feed).filter(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def insert_punches(feed: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Valid feed rows whose action is exactly the insert action."""
    return valid_punches(feed).filter(F.col("action") == rules.insert_action)


def upsert_punches(history: DataFrame | None, feed: DataFrame, today: dt.date) -> DataFrame:
    """Load the feed's insert rows into the punch history: history rows
    sharing a loaded row's key are replaced, and loaded rows are stamped
    with ``today``. Repeated feed rows are all loaded. A NULL key part
    matches nothing, so such history rows stay."""
    loaded = insert_punches(feed).select(*PUNCH_KEY, F.lit(today).alias("load_date"))
    if history is None:
        return loaded
    keys = loaded.select(*PUNCH_KEY).distinct()
    cond = [history[k] == keys[k] for k in PUNCH_KEY]
    kept = history.join(keys, cond, "left_anti")
    return kept.unionByName(loaded)


def arrived_on_time() -> Column:
    """Whether a parsed reading came in before the second midnight after its day."""
    return in_time(F.col("received_at"), F.col("punch_date"))


def timely_feed(feed: DataFrame) -> DataFrame:
    """The valid feed rows that arrived on time, as received."""
    return valid_punches(feed).filter(arrived_on_time()).select(*FEED_COLUMNS)


def late_punches(feed: DataFrame) -> DataFrame:
    """Employee-days known only from readings that arrived late: none of
    their valid readings came in before the second midnight after the day."""
    on_time = arrived_on_time()
    return (
        valid_punches(feed)
        .groupBy("store_id", "employee_id", F.col("punch_date").alias("work_date"))
        .agg(
            F.count_if(on_time).alias("_on_time"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .filter(F.col("_on_time") == 0)
        .drop("_on_time")
    )


# --- roster ---------------------------------------------------------------


def catalogue(role_shares: DataFrame) -> DataFrame:
    """One catalogue row per (store, station, role)."""
    return role_shares.dropDuplicates(["store_id", "station_id", "role_id"]).select(
        "store_id", "station_id", "role_id", "share"
    )


def roster_holders(
    positions: DataFrame, span: Span | None, mode: str, store_days: DataFrame | None = None
) -> DataFrame:
    """(store, role, date, employee) of versions counting on each date of the
    span, or on each of ``store_days``; a holder needs a payee."""
    if mode == "roster":
        # Repeated versions collapse in the distinct below, so the
        # candidates need no de-duplication of their own.
        versions = positions.filter(roster_candidate_filter())
    elif mode == "live":
        versions = positions_live(positions)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    versions = versions.filter(F.col("payee_id").isNotNull())
    if store_days is not None:
        in_force = (F.col("start_date") <= F.col("work_date")) & (F.col("work_date") < F.col("end_date"))
        held = versions.join(store_days, "store_id").filter(in_force)
        return held.select("store_id", "role_id", "employee_id", "work_date").distinct()
    return (
        versions.select(
            "store_id",
            "role_id",
            "employee_id",
            F.explode(explode_days(F.col("start_date"), F.col("end_date"), span)).alias("work_date"),
        )
        .distinct()
    )


def build_roster(
    role_shares: DataFrame,
    positions: DataFrame,
    span: Span | None,
    mode: str = "roster",
    scope: DataFrame | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Roster rows, flags not yet set: one per holder of each catalogue role,
    or one placeholder when the role has no holder that day.

    Each catalogue row is expanded to the span's dates (a bounded array),
    then left-joined to the holders on (store, role, date). Holders are estimated by
    their versions, not by the days these cover, so the join is kept from gathering
    them in one place. With ``scope``
    (store_id, work_date) only these store-days are built, however far apart they
    are, and the span plays no part.
    """
    if scope is None:
        slots = catalogue(role_shares).withColumn("work_date", F.explode(span_array(span)))
        holders = roster_holders(positions, span, mode)
    else:
        store_days = scope.select("store_id", "work_date").distinct().hint("merge")
        slots = catalogue(role_shares).join(store_days, "store_id")
        holders = roster_holders(positions, None, mode, store_days)
    placeholder = F.concat(
        F.col("store_id").cast("string"),
        F.col("station_id").cast("string"),
        F.col("role_id"),
        F.col("share").cast("int").cast("string"),
    )
    return slots.join(holders.hint("merge"), ["store_id", "role_id", "work_date"], "left").select(
        "store_id",
        "station_id",
        "role_id",
        "work_date",
        F.coalesce(F.col("employee_id"), placeholder).alias("employee_id"),
        "share",
        F.lit(rules.new_row_status).alias("status"),
    )


def mark_rest_and_attendance(roster: DataFrame, rest: DataFrame, attended: DataFrame) -> DataFrame:
    """Set ``is_rest`` and ``is_present`` where (store_id, employee_id,
    work_date) appears in ``rest`` and ``attended``. Both key sets are
    combined in one aggregate, so the roster takes a single join; as many as the
    roster's rows, they are merged with it, not broadcast."""
    key = ["store_id", "employee_id", "work_date"]
    flags = (
        rest.select(*key, F.lit(True).alias("_rest"), F.lit(False).alias("_present"))
        .unionByName(attended.select(*key, F.lit(False).alias("_rest"), F.lit(True).alias("_present")))
        .groupBy(*key)
        .agg(F.bool_or("_rest").alias("_rest"), F.bool_or("_present").alias("_present"))
    )
    return (
        roster.join(flags.hint("merge"), key, "left")
        .withColumn("is_rest", F.coalesce(F.col("_rest"), F.lit(False)))
        .withColumn("is_present", F.coalesce(F.col("_present"), F.lit(False)))
        .drop("_rest", "_present")
    )


def rest_keys(rest_days: DataFrame) -> DataFrame:
    return rest_days.select("store_id", "employee_id", F.col("rest_date").alias("work_date"))


def daily_roster(
    role_shares: DataFrame,
    positions: DataFrame,
    rest_days: DataFrame,
    punch_feed: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """Seed the roster for every date of the span, with rest flags from the
    rest schedule and attendance from any valid clock reading."""
    roster = build_roster(role_shares, positions, span, "roster", rules=rules)
    attended = valid_punches(punch_feed).select(
        "store_id", "employee_id", F.col("punch_date").alias("work_date")
    )
    return mark_rest_and_attendance(roster, rest_keys(rest_days), attended).select(*ROSTER_COLUMNS)


def live_store_days(
    role_shares: DataFrame,
    positions: DataFrame,
    rest_days: DataFrame,
    punch_history: DataFrame,
    scope: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Roster rows of the scoped store-days, built anew from live positions and
    the punch history, without earlier statuses and adjusted shares."""
    rebuilt = build_roster(role_shares, positions, None, "live", scope=scope, rules=rules)
    attended = punch_history.select("store_id", "employee_id", F.col("punch_date").alias("work_date"))
    return mark_rest_and_attendance(rebuilt, rest_keys(rest_days), attended).select(*ROSTER_COLUMNS)


def rebuild_roster(
    roster: DataFrame,
    role_shares: DataFrame,
    positions: DataFrame,
    rest_days: DataFrame,
    punch_history: DataFrame,
    scope: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """Replace the scoped store-days of the span with rows rebuilt from live
    positions and the punch history; earlier statuses and adjusted shares of those
    store-days are discarded, other rows stay."""
    inside = F.col("work_date").between(F.lit(span.start), F.lit(span.end))
    scope = scope.select("store_id", "work_date").filter(inside).distinct()
    rebuilt = live_store_days(role_shares, positions, rest_days, punch_history, scope, rules)
    kept = roster.join(scope, ["store_id", "work_date"], "left_anti").select(*ROSTER_COLUMNS)
    return kept.unionByName(rebuilt)


def apply_statuses(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """The roster with the status that the last of the recorded ``changes`` gives a
    row, by ``change_id``; rows without a change keep theirs."""
    key = [*CREW, "employee_id"]
    last = changes.groupBy(*key).agg(F.max_by("status", "change_id").alias("_changed"))
    changed = roster.join(last.hint("merge"), key, "left").withColumn("status", F.coalesce("_changed", "status"))
    return changed.select(*roster.columns)


def new_store_days(roster: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of store-days not yet in ``existing``, so a rerun adds nothing."""
    if existing is None:
        return roster
    done = existing.select("store_id", "work_date").distinct()
    return roster.join(done, ["store_id", "work_date"], "left_anti")


# --- headcounts and day labels ----------------------------------------------


def crew_headcounts(roster: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Per crew: active and present, present in any status, undistributed."""
    present = F.col("is_present")
    return roster.groupBy(*CREW).agg(
        F.count_if(F.col("status").isin(*rules.active_statuses) & present).alias("n"),
        F.count_if(present).alias("n_support"),
        F.count_if(F.col("status").isin(*rules.undistributed_statuses)).alias("n_undist"),
    )


def duplicate_roles(roster: DataFrame) -> DataFrame:
    """Roles worked by two or more present people in a crew, any status."""
    return (
        roster.groupBy(*CREW, "role_id")
        .agg(F.count_if(F.col("is_present")).alias("n_present"))
        .filter(F.col("n_present") >= 2)
    )


def classify_days(
    positions: DataFrame,
    holidays: DataFrame,
    leaves: DataFrame,
    roster: DataFrame,
    span: Span,
    rules: Rules = RULES,
) -> DataFrame:
    """Label every employee and date of the span.

    Holiday, rest and leave count only for employees with a current
    position; the holiday is that of the current position's store.
    Attendance needs no position. The first matching rule wins: holiday
    (no rest, no leave), rest, vacation, disability, absence, no roster row,
    attendance. A leave of another type blocks the holiday rule only.
    """
    employees = positions.select("employee_id").distinct()
    grid = employees.withColumn("work_date", F.explode(span_array(span)))

    current = positions_current(positions).select("employee_id", "store_id").distinct()
    holiday = (
        current.join(
            holidays.select("store_id", F.col("holiday_date").alias("work_date")).distinct(),
            "store_id",
        )
        .select("employee_id", "work_date")
        .distinct()
        .withColumn("is_holiday", F.lit(True))
    )
    leave = (
        leaves.join(current.select("employee_id").distinct(), "employee_id", "left_semi")
        .select(
            "employee_id",
            "leave_type",
            F.explode(explode_days_inclusive(F.col("start_date"), F.col("end_date"), span)).alias("work_date"),
        )
        .groupBy("employee_id", "work_date")
        .agg(F.min("leave_type").alias("leave_type"))
    )
    active = roster.filter(F.col("status").isin(*rules.active_statuses))
    attendance = active.groupBy("employee_id", "work_date").agg(
        F.bool_or(F.col("is_rest")).alias("any_rest"),
        F.bool_or(F.col("is_present")).alias("any_present"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    has_current = current.select("employee_id").distinct().withColumn("has_current", F.lit(True))

    j = (
        grid.join(holiday, ["employee_id", "work_date"], "left")
        .join(leave.hint("merge"), ["employee_id", "work_date"], "left")
        .join(attendance, ["employee_id", "work_date"], "left")
        .join(has_current, "employee_id", "left")
    )
    rest = F.coalesce(F.col("has_current"), F.lit(False)) & F.coalesce(F.col("any_rest"), F.lit(False))
    hol = F.coalesce(F.col("is_holiday"), F.lit(False))
    lt = F.col("leave_type")
    absent = (F.col("n_rows") > 0) & ~F.coalesce(F.col("any_present"), F.lit(False))
    label = (
        F.when(hol & ~rest & lt.isNull(), rules.holiday_label)
        .when(rest, rules.rest_label)
        .when(lt == rules.vacation_leave, rules.vacation_label)
        .when(lt == rules.disability_leave, rules.disability_label)
        .when(absent, rules.absence_label)
        .when(F.col("n_rows").isNull(), rules.not_applicable_label)
        .otherwise(rules.attendance_label)
    )
    return j.select("employee_id", "work_date", label.alias("label"))
