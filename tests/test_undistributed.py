"""The undistributed run adds credits to stored assignments once."""

from __future__ import annotations

from crewpay.plans import undistributed
from support import rows_of_spark


def test_a_second_run_adds_no_credit_twice(spark, small, tmp_path):
    state = str(tmp_path)
    first = rows_of_spark(undistributed.undistributed_sales_run(spark, small, state=state))
    stored = spark.read.parquet(f"{state}/assignments")
    assert stored.count() == sum(n for row, n in first.items() if row[1] is not None) > 0
    assert rows_of_spark(undistributed.undistributed_sales_run(spark, small, state=state)) == first
    again = spark.read.parquet(f"{state}/assignments")
    assert again.count() == again.select("txn_id", "employee_id").distinct().count() == stored.count()
    facts = spark.read.parquet(f"{state}/facts")
    flagged = {row[0] for row in first if row[-1]}
    assert {r.txn_id for r in facts.filter("is_undistributed").collect()} == flagged
    assert facts.count() > len(flagged)
