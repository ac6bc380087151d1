"""The whole daily share chain against a plain-Python version of the same
rules, crew by crew, with Decimal arithmetic."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_DOWN, Decimal

import pytest

from crewpay.operators import shares as sh
from crewpay.plans.attendance import roster_of
from crewpay.sources import Tables

ACTIVE = ("0", "2", "4")
ZEROED = ("0", "1", "2", "3", "4")


def q(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_DOWN)


def chain_by_hand(rows, catalogue, vacant_by_station, statuses=ACTIVE):
    """rows: dicts of one crew. Returns {employee, role: share} or None when
    the crew is dropped for conflicting support shares."""
    rows = [dict(r) for r in rows]
    active = [r for r in rows if r["status"] in ACTIVE]
    present = [r for r in rows if r["is_present"] is True]
    takers = [r for r in active if r["is_present"] is True]
    n = len(takers)
    # Absences.
    donors = [r for r in active if r["is_present"] is False and "C" not in r["employee_id"] and r["share"] != 0]
    if donors and n > 0:
        d = sum(r["share"] for r in donors)
        for r in takers:
            r["share"] = q(r["share"] + q(d / n, 5), 5)
    # Vacancies.
    v = vacant_by_station.get((rows[0]["store_id"], rows[0]["station_id"]), Decimal(0))
    if v > 0 and n > 0:
        for r in present:
            r["share"] = q(r["share"] + q(v, 5) / n, 5)
    # Extra support.
    by_role = defaultdict(list)
    for r in present:
        by_role[r["role_id"]].append(r)
    dup = [role for role, rs in by_role.items() if len(rs) >= 2]
    if len(dup) == 1:
        ps = {r["share"] for r in by_role[dup[0]] if r["status"] in statuses}
        if len(ps) >= 2:
            return None
        m = len(present)
        for r in present:
            r["share"] = None if not ps else q(r["share"] - q(next(iter(ps)) / m, 6), 5)
    elif len(dup) == 2:
        for r in rows:
            r["share"] = catalogue.get((r["store_id"], r["station_id"], r["role_id"]), r["share"])
    # Normalisation.
    if n > 0:
        s = sum(r["share"] for r in takers if r["share"] is not None)
        for r in takers:
            if r["share"] is not None:
                r["share"] = q(r["share"] + (100 - s) / n, 5)
    for r in rows:
        if r not in takers and r["is_present"] is False and r["status"] in ZEROED:
            r["share"] = Decimal(0)
    return {(r["employee_id"], r["role_id"]): r["share"] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_chain_matches_hand_computation(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    roster = roster_of(t)
    vacant = sh.vacant_roles(t.role_shares, sh.station_staff_from_positions(t.positions, t.role_shares))
    got_rows = sh.rebalance_chain(roster, t.role_shares, vacant).collect()

    catalogue = {(r["store_id"], r["station_id"], r["role_id"]): r["share"] for r in t.role_shares.collect()}
    vacant_by_station = defaultdict(Decimal)
    for r in vacant.collect():
        vacant_by_station[(r["store_id"], r["station_id"])] += r["share"]
    crews = defaultdict(list)
    for r in roster.collect():
        crews[(r["store_id"], r["station_id"], r["work_date"])].append(r.asDict())
    want = {}
    for key, rows in crews.items():
        out = chain_by_hand(rows, catalogue, vacant_by_station)
        if out is not None:
            for (emp, role), share in out.items():
                want[key + (emp, role)] = share
    got = {
        (r["store_id"], r["station_id"], r["work_date"], r["employee_id"], r["role_id"]): r["share"] for r in got_rows
    }
    assert got == want
