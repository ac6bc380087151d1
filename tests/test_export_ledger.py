"""Exports of all kinds share one stored ledger."""

from __future__ import annotations

import datetime as dt

from crewpay.plans import payroll

WEEKS = [(1, dt.date(2024, 1, 8)), (2, dt.date(2024, 1, 15))]


def _requests(spark, *kinds):
    rows = [(*week, kind) for week in WEEKS for kind in kinds]
    return spark.createDataFrame(rows, "period_id long, sent_on date, kind string")


def _ids(exports):
    return [r.export_id for r in exports.orderBy("sent_on", "file_name").collect()]


def test_an_export_that_is_not_recorded_leaves_its_id_to_the_next(spark):
    exports = payroll.allocate_exports(None, _requests(spark, "cancellation", "load", "no_plan"), payroll.CYCLE_CLOCK)
    found = {(r.period_id, r.kind): r.export_id for r in exports.collect()}
    assert [found[week, kind] for week in (1, 2) for kind in payroll.KINDS] == [1, 2, 2, 3, 4, 4]
    assert _ids(payroll.allocate_exports(None, _requests(spark, "no_plan"), payroll.CYCLE_CLOCK)) == [1, 1]


def test_another_cycle_on_the_same_folder_continues_the_ids(spark, small, tmp_path):
    state = str(tmp_path / "state")
    first = payroll.weekly_export_cycle(spark, small, state=state).collect()
    recorded = sorted(r.file_name for r in first if r.is_recorded)
    ledger = spark.read.parquet(f"{state}/ledger")
    assert sorted(r.file_name for r in ledger.collect()) == recorded
    assert {r.export_id for r in ledger.collect()} == set(range(1, len(recorded) + 1))
    history = spark.read.parquet(f"{state}/history").count()
    assert history == sum(r.row_count for r in first if r.kind == "load") > 0
    again = payroll.weekly_export_cycle(spark, small, state=state).collect()
    assert min(r.export_id for r in again) == len(recorded) + 1
    assert spark.read.parquet(f"{state}/history").count() == 2 * history
    one = payroll.payroll_load_extract(spark, small, state=state).first()
    assert int(one.export_id) == 2 * len(recorded) + 1


def test_extracts_have_the_run_user_and_code_texts(spark, small):
    rows = payroll.payroll_export_file(spark, small).select("email", "code", "description").distinct().collect()
    assert any(r.email and "@" in r.email for r in rows) and any(r.description != r.code for r in rows)
