"""Properties of the share steps on generated crews."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crewpay.operators import shares as sh
from support import rows_of_spark
from test_worked_cases import ROSTER_SCHEMA

DAY = dt.date(2024, 2, 1)

member = st.tuples(
    st.decimals(min_value=Decimal("-50"), max_value=Decimal("120"), places=5),
    st.sampled_from([True, False, None]),
    st.sampled_from(["0", "2", "4", "1", "5"]),
)
crews = st.lists(st.lists(member, min_size=1, max_size=6), min_size=1, max_size=4)


def _roster(spark, crews_):
    rows = []
    for station, members in enumerate(crews_, start=1):
        for i, (share, present, status) in enumerate(members):
            rows.append((9, station, f"C{station}0{i}", DAY, f"E{station}{i}", share, status, False, present))
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(crews)
def test_normalised_total_is_100_within_truncation(spark, crews_):
    out = sh.normalize_shares(_roster(spark, crews_)).collect()
    by_crew = {}
    for r in out:
        if r["status"] in ("0", "2", "4") and r["is_present"] is True:
            total, n = by_crew.get(r["station_id"], (Decimal(0), 0))
            by_crew[r["station_id"]] = (total + r["share"], n + 1)
    for total, n in by_crew.values():
        assert abs(total - 100) < Decimal("0.00001") * n


@SETTINGS
@given(crews)
def test_rows_outside_scope_never_change(spark, crews_):
    roster = _roster(spark, crews_)
    scope = spark.createDataFrame([(9, 1, DAY)], "store_id int, station_id int, work_date date")
    before = {r["employee_id"]: r["share"] for r in roster.filter("station_id <> 1").collect()}
    after = sh.normalize_shares(sh.redistribute_absent(roster, scope), scope)
    assert {r["employee_id"]: r["share"] for r in after.filter("station_id <> 1").collect()} == before


@SETTINGS
@given(crews)
def test_result_does_not_depend_on_partitioning(spark, crews_):
    roster = _roster(spark, crews_)
    one = rows_of_spark(sh.normalize_shares(sh.redistribute_absent(roster.repartition(1))))
    many = rows_of_spark(sh.normalize_shares(sh.redistribute_absent(roster.repartition(7))))
    assert one == many
