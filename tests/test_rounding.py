"""Rounding of payroll lines as a setting."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from crewpay.config import RULES
from crewpay.operators import payroll as pr

SCHEMA = (
    "period_id long, sent_on date, employee_id string, store_code string, station_id int, code string, "
    "value decimal(25,10), units decimal(25,10), period_code string"
)


def test_rounding_comes_before_equal_amounts_collapse(spark):
    values = [Decimal("100.004"), Decimal("100.005")]
    rows = [(1, dt.date(2024, 1, 5), "7", "101", 2, "P0139", value, Decimal(1), "0001") for value in values]
    eligible = spark.createDataFrame(rows, SCHEMA)
    line = pr.rounding_impact(eligible).first()
    assert (line.amount, line.amount_half_up) == (Decimal("100.00"), Decimal("200.01"))
    for half_up, amount in ((False, "100.00"), (True, "200.01")):
        found = pr.payroll_lines(eligible, rules=replace(RULES, half_up=half_up)).first()
        assert found.amount == Decimal(amount)
