"""Hand-worked cases for each rule, on small tables built here (all ids,
names and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from crewpay.config import Span
from crewpay.functions.columns import set_number
from crewpay.operators import changes as ch
from crewpay.operators import crediting as cr
from crewpay.operators import payroll as pr
from crewpay.operators import roster as ro
from crewpay.operators import shares as sh
from crewpay.operators import shrinkage as shr
from crewpay.sources.tables import SCHEMAS

DAY = dt.date(2024, 1, 10)
ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.IntegerType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("role_id", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("share", T.DecimalType(10, 5)),
        T.StructField("status", T.StringType()),
        T.StructField("is_rest", T.BooleanType()),
        T.StructField("is_present", T.BooleanType()),
    ]
)


def crew(spark, members):
    """members: (employee, role, share, present[, status])."""
    rows = []
    for m in members:
        emp, role, share, present = m[:4]
        status = m[4] if len(m) > 4 else "0"
        rows.append((7, 2, role, DAY, emp, D(str(share)), status, False, present))
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


def shares_of(df):
    return {r["employee_id"]: r["share"] for r in df.collect()}


def catalogue(spark, rows):
    schema = SCHEMAS["role_shares"]
    return spark.createDataFrame([(7, 2, role, D(str(s)), 1) for role, s in rows], schema)


def test_absent_share_split_among_present(spark):
    r = crew(spark, [("1", "C201", 40, True), ("2", "C202", 30, True), ("3", "C203", 20, True), ("4", "C204", 10, False)])
    out = shares_of(sh.redistribute_absent(r))
    assert out == {"1": D("43.33333"), "2": D("33.33333"), "3": D("23.33333"), "4": D("10.00000")}
    # Normalising that result zeroes the absentee; the total stays 99.99999.
    norm = shares_of(sh.normalize_shares(sh.redistribute_absent(r)))
    assert norm == {"1": D("43.33333"), "2": D("33.33333"), "3": D("23.33333"), "4": D("0.00000")}


def test_absent_placeholder_gives_nothing(spark):
    r = crew(spark, [("1", "C201", 40, True), ("2", "C202", 30, True), ("3", "C203", 20, True), ("72C2041", "C204", 10, False)])
    out = shares_of(sh.redistribute_absent(r))
    assert out["1"] == D("40.00000") and out["72C2041"] == D("10.00000")


def test_second_absence_run_adds_again(spark):
    r = crew(spark, [("1", "C201", 40, True), ("4", "C204", 10, False)])
    twice = shares_of(sh.redistribute_absent(sh.redistribute_absent(r)))
    assert twice["1"] == D("60.00000")


def test_vacant_role_split(spark):
    r = crew(spark, [("1", "C201", 50, True), ("2", "C202", 30, True)])
    vacant = catalogue(spark, [("C203", 20)]).select("store_id", "station_id", "role_id", "share")
    out = shares_of(sh.redistribute_vacant(r, vacant))
    assert out == {"1": D("60.00000"), "2": D("40.00000")}


def test_extra_support_charges_one_duplicated_role(spark):
    r = crew(spark, [("1", "C201", 50, True), ("2", "C202", 30, True), ("3", "C203", 20, True), ("4", "C203", 20, True)])
    cat = catalogue(spark, [("C201", 50), ("C202", 30), ("C203", 20)])
    out = shares_of(sh.adjust_extra_support(r, cat))
    assert out == {"1": D("45.00000"), "2": D("25.00000"), "3": D("15.00000"), "4": D("15.00000")}


def test_extra_support_statuses_that_supply_the_share(spark):
    r = crew(
        spark,
        [("1", "C201", 50, True), ("2", "C202", 30, True), ("3", "C203", 20, True, "4"), ("4", "C203", 20, True, "4")],
    )
    cat = catalogue(spark, [("C201", 50), ("C202", 30), ("C203", 20)])
    narrow = shares_of(sh.adjust_extra_support(r, cat, share_statuses=("0", "2")))
    assert set(narrow.values()) == {None}
    wide = shares_of(sh.adjust_extra_support(r, cat, share_statuses=("0", "2", "4")))
    assert wide["1"] == D("45.00000")


def test_extra_support_two_and_three_duplicated_roles(spark):
    cat = catalogue(spark, [("C201", 50), ("C202", 30), ("C203", 20)])
    two = crew(spark, [("1", "C201", 11, True), ("2", "C201", 12, True), ("3", "C202", 13, True), ("4", "C202", 14, True), ("5", "C203", 15, False)])
    assert shares_of(sh.adjust_extra_support(two, cat)) == {
        "1": D("50.00000"), "2": D("50.00000"), "3": D("30.00000"), "4": D("30.00000"), "5": D("20.00000")
    }
    three = crew(
        spark,
        [("1", "C201", 1, True), ("2", "C201", 1, True), ("3", "C202", 2, True), ("4", "C202", 2, True), ("5", "C203", 3, True), ("6", "C203", 3, True)],
    )
    assert shares_of(sh.adjust_extra_support(three, cat)) == shares_of(three)


def test_extra_support_conflicting_shares_are_reported(spark):
    r = crew(spark, [("1", "C201", 50, True), ("3", "C203", 20, True), ("4", "C203", 25, True)])
    cat = catalogue(spark, [("C201", 50), ("C203", 20)])
    assert sh.adjust_extra_support(r, cat).count() == 0
    report = sh.support_conflicts(r).collect()
    assert [(x["role_id"], x["lowest_share"], x["highest_share"]) for x in report] == [
        ("C203", D("20.00000"), D("25.00000"))
    ]


@pytest.mark.parametrize(
    "given,expected",
    [
        ([50, 40, 20], ["46.66666", "36.66666", "16.66666"]),
        ([90, 90, 2], ["62.66666", "62.66666", "-25.33333"]),
    ],
)
def test_normalise_in_equal_additive_steps(spark, given, expected):
    r = crew(spark, [(str(i), f"C20{i}", s, True) for i, s in enumerate(given)])
    out = shares_of(sh.normalize_shares(r))
    assert [out[str(i)] for i in range(len(given))] == [D(e) for e in expected]


def test_normalise_leaves_null_attendance_alone(spark):
    r = crew(spark, [("1", "C201", 40, True), ("2", "C202", 30, None)])
    out = shares_of(sh.normalize_shares(r))
    assert out == {"1": D("100.00000"), "2": D("30.00000")}


def test_balance_undistributed(spark):
    r = crew(spark, [("1", "C201", 1, False, "5"), ("2", "C202", 2, False, "5")])
    cat = catalogue(spark, [("C201", 40), ("C202", 30)])
    assert shares_of(sh.balance_undistributed(r, cat)) == {"1": D("55.00000"), "2": D("45.00000")}


def test_scope_leaves_other_crews_unchanged(spark):
    r = crew(spark, [("1", "C201", 50, True), ("2", "C202", 40, True)])
    scope = spark.createDataFrame([(7, 3, DAY)], "store_id int, station_id int, work_date date")
    assert shares_of(sh.normalize_shares(r, scope)) == shares_of(r)


def test_placeholder_id_and_rest_and_attendance(spark):
    cat = spark.createDataFrame([(7, 2, "C201", D("12.9"), 1)], SCHEMAS["role_shares"])
    positions = spark.createDataFrame([], SCHEMAS["positions"])
    # Feed rows are made up; one has a non-insert action and still marks attendance.
    feed = spark.createDataFrame(
        [(" 7 ", "72C20112", "1/10/2024", "E", "1", "ELIMINAR", dt.datetime(2024, 1, 10, 8))], SCHEMAS["punch_feed"]
    )
    rest = spark.createDataFrame([(7, "72C20112", DAY)], SCHEMAS["rest_days"])
    roster = ro.daily_roster(cat, positions, rest, feed, Span(DAY, DAY)).collect()
    assert [(x["employee_id"], x["is_rest"], x["is_present"]) for x in roster] == [("72C20112", True, True)]
    assert ro.insert_punches(feed).count() == 0


def test_quarantine_reasons(spark):
    rows = [
        (None, "1", "1/2/2024", "E", "1", "INSERTAR", dt.datetime(2024, 1, 2)),
        ("7", "  ", "1/2/2024", "E", "1", "INSERTAR", dt.datetime(2024, 1, 2)),
        ("7", "1", "31/02/2024", "E", "1", "INSERTAR", dt.datetime(2024, 1, 2)),
        ("7", "1", "2024-01-15", "E", "1", "INSERTAR", dt.datetime(2024, 1, 2)),
        ("7", "1", "01/02/2024", "E", "1", "INSERTAR", dt.datetime(2024, 1, 2)),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["punch_feed"])
    assert [r["reason"] for r in ro.quarantine_punches(feed).collect()] == ["store", "employee", "day", "day"]
    assert ro.valid_punches(feed).count() == 1


def test_classify_days_order(spark):
    positions = spark.createDataFrame(
        [(1, e, "7", 7, "C201", "P", 1, 1, dt.date(2020, 1, 1), dt.date(2200, 1, 1), True, dt.date(2200, 1, 1)) for e in "abcd"],
        SCHEMAS["positions"],
    )
    holidays = spark.createDataFrame([(7, DAY, "feriado")], SCHEMAS["holidays"])
    leaves = spark.createDataFrame(
        [("b", 1, DAY, DAY), ("d", 3, DAY, DAY)], SCHEMAS["leaves"]
    )
    roster = spark.createDataFrame(
        [
            (7, 2, "C201", DAY, "a", D("10"), "0", True, False),
            (7, 2, "C201", DAY, "b", D("10"), "0", False, False),
            (7, 2, "C201", DAY, "c", D("10"), "0", False, True),
            (7, 2, "C201", DAY, "d", D("10"), "0", False, False),
        ],
        ROSTER_SCHEMA,
    )
    out = {r["employee_id"]: r["label"] for r in ro.classify_days(positions, holidays, leaves, roster, Span(DAY, DAY)).collect()}
    assert out == {"a": "DESCANSO", "b": "VACACIONES", "c": "FESTIVO", "d": "FALTA"}


def _readings(spark, rows):
    txns = spark.createDataFrame(
        [
            (i, "T", 0, "MERMA", d, i, 1, None, None, D(str(v)), None, "7", D(str(v)) / 10, 1, dt.datetime(2024, 1, 1))
            for i, (d, v) in enumerate(rows, start=1)
        ],
        SCHEMAS["txns"],
    )
    return shr.shrinkage_readings(txns)


def _probe(spark, readings, day):
    probes = spark.createDataFrame([(7, 1, day)], "store_id int, period_id bigint, probe_date date")
    r = shr.shrinkage_lookup(probes, readings, Span(day, day)).collect()[0]
    return r["actual"], r["prior_sum"]


def test_shrinkage_as_of_and_prior_sum(spark):
    monthly = _readings(spark, [(dt.date(2024, m, 1), m) for m in range(1, 6)])
    assert _probe(spark, monthly, dt.date(2024, 5, 15)) == (D(5), D(9))
    sparse = _readings(spark, [(dt.date(2023, 5, 14), 7), (dt.date(2024, 5, 1), 5)])
    assert _probe(spark, sparse, dt.date(2024, 5, 14)) == (D(5), D(7))
    assert _probe(spark, sparse, dt.date(2024, 5, 15)) == (D(5), None)


def test_set_number(spark):
    df = spark.createDataFrame([(10000000001234567, "42")], "txn_id bigint, employee_id string")
    assert df.select(set_number()).first()[0] == "123456742"


def test_each_credit_once_tells_apart_all_that_differs(spark):
    # Credits made up for the test: one repeated, the others unlike it in one column.
    day = dt.date(2024, 1, 5)
    credit = ("T", 10010000000000001, "0000001e", day, 7, "e", 1)
    others = [
        ("U", *credit[1:]),
        (*credit[:4], None, *credit[5:]),
        (*credit[:2], None, *credit[3:5], None, 1),
        (*credit[:6], 2),
    ]
    schema = "tenant string, txn_id long, set_number string, txn_date date, sales_order_id long, employee_id string, unit_id long"
    credits = spark.createDataFrame([credit, credit, *others, *others], schema)
    once = cr.each_credit_once(credits)
    assert once.columns == credits.columns
    assert sorted(map(repr, once.collect())) == sorted(map(repr, credits.distinct().collect()))
    assert once.count() == 5


def _eligible(spark, rows):
    return spark.createDataFrame(
        [
            (i, 1, 1, dt.date(2024, 1, 5), 1, "e1", "7", 2, code, "COMISION_ROJA", D(v), D(u), D(0), D(1), "0001")
            for i, (code, v, u) in enumerate(rows)
        ],
        "deposit_id bigint, period_id bigint, run_id bigint, sent_on date, position_id bigint, employee_id string, "
        "store_code string, station_id int, code string, earning_group string, value decimal(25,10), "
        "units decimal(25,10), new_hire decimal(25,10), eligibility decimal(25,10), period_code string",
    )


def test_distinct_amounts_summed_and_label(spark):
    e = _eligible(spark, [("P0139", "100.001", "1"), ("P0139", "100.004", "2"), ("P0139", "50", "3")])
    line = pr.payroll_lines(e).collect()[0]
    assert (line["amount"], line["param_num2"]) == (D("150.00"), D("0.00"))
    assert line["batch_label"] == "COM-0007-0001-2-05/01/2024"


def test_swapped_code_sends_units_as_amount(spark):
    e = _eligible(spark, [("P0167", "250", "2"), ("P0167", "-5", "9")])
    line = pr.payroll_lines(e).collect()[0]
    assert (line["amount"], line["param_num2"]) == (D("2.00"), D("250.00"))


def test_history_key_change_closes_both_inserts(spark):
    k = {"company_id": "CIA1", "store_id": 7, "station_id": 1, "production_date": DAY}
    l_ = dict(k, station_id=2)

    def img(key):
        return Row(**key, status="A", created_date=None, modified_date=None, created_by="u", modified_by="u")

    t = [dt.datetime(2024, 1, 10, h) for h in (1, 2, 3)]
    schema = SCHEMAS["control_changes"]
    changes = spark.createDataFrame(
        [(1, "I", t[0], None, img(k)), (2, "I", t[1], None, img(k)), (3, "U", t[2], img(k), img(l_))], schema
    )
    hist = {r["seq"]: (r["station_id"], r["closed_at"], r["action"]) for r in ch.history_from_changes(changes).collect()}
    assert hist == {1: (1, t[2], "CREACIÓN"), 2: (1, t[2], "CREACIÓN"), 3: (2, None, "ACTUALIZACIÓN")}


def test_station_staff_null_payee_removes_for_good(spark):
    feed = spark.createDataFrame(
        [(1, "e1", 7, "C201", None), (2, "e1", 7, "C201", "PAY1")],
        "seq bigint, employee_id string, store_id int, role_id string, payee_id string",
    )
    stations = spark.createDataFrame([(7, "C201", 2)], "store_id int, role_id string, station_id int")
    assert ch.sync_station_staff(None, feed, stations, DAY).count() == 0


def test_week_has_eight_days(spark):
    from crewpay.operators.dimensions import week_day_periods

    rows = [(100, "week", "w", "SEM", dt.date(2024, 1, 6), dt.date(2024, 1, 13), dt.date(2200, 1, 1))]
    rows += [
        (i, "day", "d", None, dt.date(2024, 1, i), dt.date(2024, 1, i + 1), dt.date(2200, 1, 1)) for i in range(1, 20)
    ]
    periods = spark.createDataFrame(rows, SCHEMAS["periods"])
    days = week_day_periods(periods).select("day_date").collect()
    assert sorted(r[0].day for r in days) == list(range(6, 14))


def test_in_place_enrichment_agrees_with_enriched_rows(spark, small):
    from crewpay.operators import crediting as cr
    from crewpay.sources import Tables

    t = Tables(spark, small)
    rows = {r["txn_id"]: (str(r["station_id"]), r["factor"]) for r in cr.enrich_transactions(t.txns, t.product_factors, None).collect()}
    after = cr.enrich_in_place(t.txns, t.product_factors, None)
    before = {r["txn_id"]: (r["station_id"], r["target"]) for r in t.txns.collect()}
    for r in after.collect():
        want = rows.get(r["txn_id"], before[r["txn_id"]])
        assert (r["station_id"], r["target"]) == want


@pytest.mark.parametrize("block_size", [1, 7, 1 << 40])
def test_history_blocks_do_not_change_the_result(spark, small, block_size):
    from crewpay.sources import Tables
    from support import rows_of_spark

    changes = ch.distinct_changes(Tables(spark, small).control_changes)
    want = rows_of_spark(ch.history_from_changes(changes, block_size=1 << 20))
    assert rows_of_spark(ch.history_from_changes(changes, block_size=block_size)) == want


def test_run_context(spark):
    from crewpay.operators.dimensions import run_context

    periods = spark.createDataFrame(
        [
            (10, "week", "2024-01-05 SEM 01   ", "SEM", dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2200, 1, 1)),
            (11, "week", "2024-01-12 SEM 02", "SEM", dt.date(2024, 1, 12), dt.date(2024, 1, 19), dt.date(2023, 1, 1)),
        ],
        SCHEMAS["periods"],
    )
    # Made-up runs and users.
    runs = spark.createDataFrame([(1, 10, "u1"), (2, 11, "u2")], "run_id bigint, period_id bigint, user_id string")
    users = spark.createDataFrame(
        [("u1", "pay@example.invalid", dt.date(2200, 1, 1)), ("u2", "old@example.invalid", dt.date(2020, 1, 1))],
        "user_id string, email string, removed_date date",
    )
    got = {r["run_id"]: (r["period_start"], r["period_code"], r["email"]) for r in run_context(runs, periods, users).collect()}
    assert got == {1: (dt.date(2024, 1, 5), "0001", "pay@example.invalid"), 2: (None, None, None)}


def _payroll_tables(spark, deposit_rows):
    """A week period, one live position with its role's station, and the
    given deposits (all values made up)."""
    week = dt.date(2024, 1, 5)
    periods = spark.createDataFrame(
        [(10, "week", "2024-01-05 SEM 01", "SEM", week, dt.date(2024, 1, 12), dt.date(2200, 1, 1))]
        + [(100 + i, "day", "d", None, week + dt.timedelta(days=i), week + dt.timedelta(days=i + 1), dt.date(2200, 1, 1))
           for i in range(8)],
        SCHEMAS["periods"],
    )
    positions = spark.createDataFrame(
        [(1, "e1", "7", 7, "C201", "P1", 5, None, dt.date(2020, 1, 1), dt.date(2200, 1, 1), True, dt.date(2200, 1, 1))],
        SCHEMAS["positions"],
    )
    roles = spark.createDataFrame([(7, 2, "C201", D("50"), 1)], SCHEMAS["role_shares"])
    deposits = spark.createDataFrame(
        [(i, 1, 10, 1, code, "COMISION_ROJA", D(v), D(u), D(0), None if e is None else D(e))
         for i, (code, v, u, e) in enumerate(deposit_rows)],
        SCHEMAS["deposits"],
    )
    return deposits, positions, periods, roles


def test_eligibility_null_fails_and_non_positive_swapped_values_drop(spark):
    deposits, positions, periods, roles = _payroll_tables(
        spark, [("P0139", "10", "1", None), ("P0139", "20", "1", "1"), ("P0167", "0", "3", "1"), ("P0167", "-4", "3", "1")]
    )
    eligible = pr.eligible_by_flag(pr.eligible_deposits(deposits, positions, periods, roles))
    lines = {r["code"]: (r["amount"], r["param_num2"]) for r in pr.payroll_lines(eligible).collect()}
    assert lines == {"P0139": (D("20.00"), D("0.00"))}


def test_no_plan_line_is_not_swapped(spark):
    from crewpay.config import Span

    deposits, positions, periods, _ = _payroll_tables(spark, [("P0167", "250", "2", "1")])
    rows = pr.no_plan_lines(deposits, positions, periods, Span(dt.date(2024, 1, 1), dt.date(2024, 3, 31))).collect()
    assert [(r["amount"], r["param_num2"], r["station_id"]) for r in rows] == [(D("250.00"), D("2.00"), 1)]


def test_cancellation_ignores_eligibility_and_value(spark):
    deposits, positions, periods, _ = _payroll_tables(spark, [("P0167", "-4", "3", "0"), ("P0139", "5", "1", None)])
    rows = pr.cancellation_lines(deposits, positions, periods).collect()
    assert sorted((r["code"], r["row_count"]) for r in rows) == [("P0139", 2), ("P0167", 2)]


def test_two_readings_on_one_date(spark):
    readings = _readings(spark, [(dt.date(2024, 1, 1), 3), (dt.date(2024, 1, 1), 4), (dt.date(2024, 2, 1), 5)])
    spans = {r["txn_id"]: (r["valid_from"], r["valid_to"]) for r in shr.shrinkage_intervals(readings).collect()}
    assert spans == {
        1: (dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
        2: (dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
        3: (dt.date(2024, 2, 1), dt.date(2200, 1, 1)),
    }
    assert _probe(spark, readings, dt.date(2024, 1, 15)) == (D(4), D(3))


def test_leave_without_end_counts_nowhere(spark):
    positions = spark.createDataFrame(
        [(1, "a", "7", 7, "C201", "P", 1, 1, dt.date(2020, 1, 1), dt.date(2200, 1, 1), True, dt.date(2200, 1, 1))],
        SCHEMAS["positions"],
    )
    holidays = spark.createDataFrame([], SCHEMAS["holidays"])
    leaves = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1), None)], SCHEMAS["leaves"])
    roster = spark.createDataFrame([(7, 2, "C201", DAY, "a", D("10"), "0", False, True)], ROSTER_SCHEMA)
    out = ro.classify_days(positions, holidays, leaves, roster, Span(DAY, DAY)).collect()
    assert [r["label"] for r in out] == ["ASISTENCIA"]


def test_late_readings_boundary(spark):
    rows = [
        ("7", "a", "1/10/2024", "E", "1", "INSERTAR", dt.datetime(2024, 1, 11, 23, 59, 59)),
        ("7", "b", "1/10/2024", "E", "1", "INSERTAR", dt.datetime(2024, 1, 12, 0, 0, 0)),
        ("7", "b", "1/10/2024", "S", "1", "ELIMINAR", dt.datetime(2024, 1, 13, 8, 0, 0)),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["punch_feed"])
    late = [(r["employee_id"], r["n_readings"], r["first_received_at"]) for r in ro.late_punches(feed).collect()]
    assert late == [("b", 2, dt.datetime(2024, 1, 12, 0, 0, 0))]
