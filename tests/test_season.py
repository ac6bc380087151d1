"""Closing a span of days on stored tables."""

from __future__ import annotations

import datetime as dt

from crewpay.config import Span
from crewpay.operators import roster as ro
from crewpay.plans import crediting
from crewpay.plans.attendance import roster_of
from crewpay.sources import Tables
from crewpay.sources.store import read_slices
from support import rows_of_spark

SPAN = Span(dt.date(2024, 3, 16), dt.date(2024, 3, 18))
CREDIT = ["txn_date", "sales_order_id", "employee_id", "original_date", "type_tag", "participation", "attended"]


def _facts(spark, out):
    return read_slices(spark, f"{out}/facts", ["txn_date"])


def test_a_span_gives_what_its_days_give_in_turn(spark, small, tmp_path):
    t = Tables(spark, small)
    shares = ro.apply_statuses(roster_of(t), t.roster_statuses)
    for day in range(16, 19):
        daily = crediting.credit_transactions(
            spark, t, t.sales_orders, dt.date(2024, 3, day), crediting.RUN_CLOCK, str(tmp_path / "days"), shares=shares
        )
    whole = crediting.credit_transactions(
        spark, t, t.sales_orders, SPAN, crediting.RUN_CLOCK, str(tmp_path / "span"), shares=shares
    )
    assert rows_of_spark(whole.select(CREDIT)) == rows_of_spark(daily.select(CREDIT))
    assert whole.where("type_tag is not null").count() > 0
    facts = [_facts(spark, tmp_path / name).drop("txn_id", "modified_at") for name in ("days", "span")]
    assert rows_of_spark(facts[1]) == rows_of_spark(facts[0].select(facts[1].columns))
    assert spark.read.parquet(str(tmp_path / "span" / "log")).count() == 3
