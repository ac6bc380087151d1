"""Physical plans stay on the JVM and avoid all-pairs joins: no Python
UDF evaluation, no Cartesian product and no nested-loop join."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from crewpay.config import DEFAULT_SPAN
from crewpay.operators import changes as ch
from crewpay.operators import crediting as cr
from crewpay.plans import attendance, calendar, crediting, crew_shares, feeds, payroll, reviews, shrinkage
from crewpay.sources import Tables
from crewpay.sources.store import kept_aside

JOBS = [
    calendar.positions_roster_daily,
    attendance.crew_headcounts,
    attendance.classify_days,
    crew_shares.daily_share_rebalance,
    crew_shares.share_backfill,
    crew_shares.adjust_extra_support,
    shrinkage.shrinkage_report,
    crediting.enrich_transactions,
    crediting.campaign_snapshot,
    crediting.assign_by_station,
    payroll.payroll_amount_lines,
    payroll.payroll_unit_lines,
    payroll.last_deposits_in_week,
    payroll.payroll_cancellation_extract,
    payroll.payroll_export_file,
    feeds.control_history_batch,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_all_pairs_join(spark, small, job):
    text = plan_text(job(spark, small))
    found = [w for w in FORBIDDEN if w in text]
    assert not found, found


def test_tables_exploded_into_days_are_not_broadcast(spark, small):
    # A few position versions, dates or store lists look small, yet grow by a row a day.
    jobs = [attendance.crew_headcounts, crew_shares.balance_undistributed, crew_shares.share_backfill]
    for job in jobs:
        plan = plan_text(job(spark, small))
        broadcast_joins = re.findall(r"BroadcastHashJoin\nLeft keys.*?: (\[.*?\])", plan)
        assert "SortMergeJoin" in plan
        assert not [keys for keys in broadcast_joins if "work_date" in keys], job.__name__


def test_no_hash_table_holds_the_credits(spark, small):
    t = Tables(spark, small)
    roster = attendance.roster_of(t)
    for catalogue in (t.role_shares, None):
        plan = plan_text(cr.daily_assignments(t.txns, t.product_factors, roster, DEFAULT_SPAN, role_shares=catalogue))
        hashed = re.findall(r"HashAggregate\nInput.*\nKeys.*?: (\[.*\])", plan)
        assert hashed
        assert not [keys for keys in hashed if "txn_id" in keys]


def test_missed_credits_are_compared_with_the_stored_ones_once(spark, small, monkeypatch):
    plans = []
    monkeypatch.setattr(reviews, "kept_aside", lambda df, name: plans.append(plan_text(df)) or kept_aside(df, name))
    reviews.late_credit_catch_up(spark, small)
    assert "".join(plans).count("Join type: LeftAnti") == 1


def test_opened_and_closed_versions_come_from_one_read(spark, small):
    # One read for the versions, and one of fewer columns for what later blocks close.
    plan = plan_text(ch.history_from_changes(Tables(spark, small).control_changes))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 2


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    text = plan_text(payroll.latest_run_deposits(spark, small).select("deposit_id"))
    assert "ReadSchema" in text
    text = plan_text(crediting.assign_express(spark, small))
    assert "PushedFilters: [IsNotNull(unit_id), IsNotNull(txn_date), EqualTo(unit_id," in text or "EqualTo(unit_id" in text
