"""Reviews of pay and credits, checked against the jobs they review."""

from __future__ import annotations

from pyspark.sql import functions as F

from crewpay.config import DEFAULT_SPAN
from crewpay.operators import crediting as cr
from crewpay.operators import payroll as pr
from crewpay.plans import reviews
from crewpay.plans.attendance import roster_of
from crewpay.sources import Tables
from support import rows_of_spark


def test_deposits_that_are_not_paid_can_go_without_changing_a_line(spark, small):
    t = Tables(spark, small)

    def lines(deposits):
        eligible = pr.eligible_deposits(deposits, t.positions, t.periods, t.role_shares)
        return rows_of_spark(pr.payroll_lines(pr.eligible_by_flag(eligible)))

    paid = reviews.deposit_outcomes(spark, small).where("outcome = 'paid'")
    assert lines(t.deposits.join(paid, "deposit_id", "left_semi")) == lines(t.deposits)


def test_line_corrections(spark):
    # Payroll lines made up for the test: one of each kind, and one unchanged.
    schema = "period_id int, employee_id string, store_code string, station_id int, code string, amount int, param_num2 int"
    old = spark.createDataFrame([(1, e, "7", 1, "P0139", 10, 0) for e in ("gone", "less", "same")], schema)
    new = spark.createDataFrame([(1, e, "7", 1, "P0139", n, 0) for e, n in (("less", 9), ("same", 10), ("new", 5))], schema)
    found = {r.employee_id: (r.action, r.old_amount, r.new_amount) for r in pr.line_corrections(old, new).collect()}
    assert found == {"gone": ("cancel", 10, None), "less": ("change", 10, 9), "new": ("add", None, 5)}


def test_catching_up_completes_the_stored_credits_once(spark, small, tmp_path):
    t = Tables(spark, small)
    added = reviews.late_credit_catch_up(spark, small, state=str(tmp_path)).count()
    stored = spark.read.parquet(f"{tmp_path}/assignments")
    every = cr.daily_assignments(t.txns, t.product_factors, roster_of(t), DEFAULT_SPAN, role_shares=t.role_shares)
    assert rows_of_spark(stored.select(every.columns)) == rows_of_spark(every)
    assert 0 < added < stored.count()
    assert reviews.late_credit_catch_up(spark, small, state=str(tmp_path)).isEmpty()


def test_reasons_of_uncredited_transactions(spark, small):
    t = Tables(spark, small)
    day = DEFAULT_SPAN.start
    store, product = t.product_factors.select("store_id", "product_id").first()
    # Facts made up for the test; nobody is present on the day.
    changes = {
        "kind": ("OTRO", store, product),
        "store": ("VENTA DIARIA", -1, product),
        "product": ("PRODUCCION DIARIA", store, None),
        "station": ("VENTA DIARIA", store, "0"),
        "attendance": ("VENTA DIARIA", store, None),
    }
    rows = [(n, day, *values, 4503599627370497, reason) for n, (reason, values) in enumerate(changes.items())]
    schema = "txn_id long, txn_date date, event_type string, line_number long, product_id string, unit_id long, expected string"
    facts = spark.createDataFrame(rows, schema)
    for name in set(t.txns.columns) - set(facts.columns):
        facts = facts.withColumn(name, F.lit(None).cast(t.txns.schema[name].dataType))
    got = cr.uncredited_transactions(facts, t.product_factors, t.role_shares, roster_of(t).limit(0), DEFAULT_SPAN)
    assert {r.txn_id: r.reason for r in got.collect()} == dict(enumerate(changes))
