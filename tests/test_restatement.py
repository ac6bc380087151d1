"""Late clock readings and recorded statuses in the stored roster."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crewpay.config import Span
from crewpay.operators import roster as ro
from crewpay.plans import attendance, crew_shares
from crewpay.sources import Tables
from support import rows_of_spark

SPAN = Span(dt.date(2024, 2, 1), dt.date(2024, 2, 10))


def test_the_last_change_gives_a_row_its_status(spark):
    day = dt.date(2024, 1, 5)
    rows = [(1, 2, day, "7", "0", "x"), (1, 2, day, "8", "0", "x"), (1, 3, day, "7", "0", "x")]
    roster = spark.createDataFrame(rows, "store_id int, station_id int, work_date date, employee_id string, status string, role_id string")
    changes = [(30, 1, 2, day, "7", "9"), (10, 1, 2, day, "7", "5"), (20, 1, 2, day, "7", "0"), (40, 1, 2, day, "999", "7")]
    table = spark.createDataFrame(changes, "change_id long, store_id int, station_id int, work_date date, employee_id string, status string")
    found = ro.apply_statuses(roster, table)
    assert found.columns == roster.columns
    assert {(r.station_id, r.employee_id): r.status for r in found.collect()} == {(2, "7"): "9", (2, "8"): "0", (3, "7"): "0"}


def test_recorded_statuses_are_balanced(spark, small):
    balanced = crew_shares.balance_undistributed(spark, small)
    before = attendance.daily_roster(spark, small).select(*crew_shares.SHARE_COLUMNS)
    changed = balanced.filter(F.col("status").isin("5", "7", "9"))
    assert changed.count() > 0
    assert changed.select(*crew_shares.SHARE_COLUMNS).exceptAll(before).count() > 0


@pytest.fixture(scope="module")
def restated(spark, small, tmp_path_factory):
    state = str(tmp_path_factory.mktemp("restated"))
    crew_shares.write_timely_roster(spark, Tables(spark, small), f"{state}/roster", SPAN)
    timely = rows_of_spark(spark.read.parquet(f"{state}/roster").select(*crew_shares.RESTATED_COLUMNS))
    return state, timely, rows_of_spark(crew_shares.attendance_restatement_run(spark, small, SPAN, state))


def test_only_store_days_with_late_readings_change(restated):
    _, timely, after = restated
    flagged = {(row[0], row[3]) for row in after if row[-1]}
    assert flagged and {(row[0], row[3]) for row in timely} - flagged
    assert {row: n for row, n in timely.items() if (row[0], row[3]) not in flagged} == {
        row: n for row, n in after.items() if not row[-1]
    }
    assert timely.keys() - after.keys()


def test_a_second_restatement_changes_nothing(spark, small, restated):
    state, _, after = restated
    assert rows_of_spark(crew_shares.attendance_restatement_run(spark, small, SPAN, state)) == after


def test_a_reading_with_a_mistyped_year_costs_one_store_day(spark, small):
    t = Tables(spark, small)
    late = spark.createDataFrame([(101, dt.date(204, 3, 1)), (101, dt.date(2024, 3, 1))], "store_id int, work_date date")
    rows = attendance.restate_store_days(t, late)
    assert {r.work_date for r in rows.select("work_date").distinct().collect()} <= {dt.date(204, 3, 1), dt.date(2024, 3, 1)}
    assert rows.count() <= 2 * 2 * t.role_shares.filter("store_id = 101").count()
