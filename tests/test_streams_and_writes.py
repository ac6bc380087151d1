"""Stream equals batch under any split, restart and replay; writes that
replace a slice are idempotent."""

from __future__ import annotations

import os
from datetime import date as dt_date
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crewpay.config import Span
from crewpay.operators import changes as ch
from crewpay.operators import roster as ro
from crewpay.plans import attendance, crediting
from crewpay.sources import Tables
from crewpay.streaming import control, punches
from support import rows_of_spark


def _split_into_files(df, folder, name, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, numbered so the stream
    picks them up in that order."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        [f] = [x for x in os.listdir(f"{folder}/tmp{i}") if x.endswith(".parquet")]
        os.rename(f"{folder}/tmp{i}/{f}", f"{folder}/{name}{i:03d}.parquet")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="crewpay-stream-")


def test_control_stream_equals_batch_across_restarts(spark, small, scratch):
    changes = Tables(spark, small).control_changes
    batch = rows_of_spark(ch.history_from_changes(ch.distinct_changes(changes)))
    feed = f"{scratch}/feed"
    _split_into_files(changes, feed, "changes", 5, ["seq"])
    root = f"{scratch}/state"
    # First run sees three files one per batch, the rest arrive later.
    staged = sorted(os.listdir(feed))
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    for f in staged[3:]:
        os.rename(f"{feed}/{f}", f"{hidden}/{f}")
    control.run_history_stream(spark, feed, root, max_files_per_trigger=1, buckets=8)
    for f in staged[3:]:
        os.rename(f"{hidden}/{f}", f"{feed}/{f}")
    # A replayed feed file: the same changes arrive again under a new name.
    os.link(f"{feed}/{staged[0]}", f"{feed}/changes999.parquet")
    got = control.run_history_stream(spark, feed, root, max_files_per_trigger=2, buckets=8)
    assert rows_of_spark(got.select(*ch.HISTORY_COLUMNS)) == batch


def test_control_sink_replayed_batch_changes_nothing(spark, small, scratch):
    changes = Tables(spark, small).control_changes
    sink = control.history_sink(spark, scratch, buckets=4)
    sink(changes, 0)
    first = rows_of_spark(spark.read.parquet(f"{scratch}/history"))
    sink(changes, 0)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/history")) == first


def test_punch_stream_equals_batch_in_any_split(spark, small, scratch):
    feed_df = Tables(spark, small).punch_feed
    want = rows_of_spark(
        ro.insert_punches(feed_df)
        .groupBy(*ro.PUNCH_KEY)
        .agg(F.to_date(F.max("received_at")).alias("load_date"))
    )
    for parts, order in [(1, ["received_at"]), (4, ["received_at"]), (3, ["employee", "day"])]:
        root = f"{scratch}/{parts}-{order[0]}"
        _split_into_files(feed_df, f"{root}/feed", "punches", parts, order)
        got = punches.run_punch_stream(spark, f"{root}/feed", f"{root}/state", max_files_per_trigger=1, buckets=4)
        assert rows_of_spark(got.select(*ro.PUNCH_KEY, "load_date")) == want
        quarantined = punches.quarantine_table(spark, f"{root}/state")
        assert quarantined.count() == ro.quarantine_punches(feed_df).count()


def test_roster_rerun_adds_no_store_day(spark, small, scratch):
    roster = attendance.roster_of(Tables(spark, small))
    path = f"{scratch}/roster"
    first = attendance.write_daily_roster(spark, roster, path).count()
    again = attendance.write_daily_roster(spark, roster, path).count()
    assert first == again == roster.count()


def test_punch_history_reload_is_unchanged(spark, small, scratch):
    feed = Tables(spark, small).punch_feed
    h, q = f"{scratch}/history", f"{scratch}/quarantine"
    first = rows_of_spark(attendance.load_punch_history(spark, feed, h, q))
    assert rows_of_spark(attendance.load_punch_history(spark, feed, h, q)) == first


def test_assignment_slice_replaced_twice_is_the_same(spark, small, scratch):
    t = Tables(spark, small)
    day = Span(crediting.RUN_DATE, crediting.RUN_DATE)
    fresh = crediting.cr.daily_assignments(t.txns, t.product_factors, attendance.roster_of(t, day), day)
    path = f"{scratch}/assignments"
    first = rows_of_spark(crediting.replace_assignments(spark, fresh, path, day))
    assert rows_of_spark(crediting.replace_assignments(spark, fresh, path, day)) == first


def test_control_sink_skips_a_seq_already_applied(spark, small, scratch):
    changes = Tables(spark, small).control_changes
    sink = control.history_sink(spark, scratch, buckets=4)
    sink(changes, 0)
    first = rows_of_spark(spark.read.parquet(f"{scratch}/history"))
    # A later copy of an applied change with another status (made up here)
    # must not replace the applied one.
    altered = changes.limit(5).withColumn("after", F.col("after").withField("status", F.lit("ZZ")))
    sink(altered, 1)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/history")) == first


def test_staff_stream_equals_batch(spark, small, scratch):
    import datetime as dt

    from crewpay.operators import dimensions as dims
    from crewpay.streaming import staff

    t = Tables(spark, small)
    # An employee feed made from the position versions, oldest first.
    feed = t.positions.select(
        (F.unix_date("start_date").cast("long") * 10_000_000_000 + F.col("position_id") % 10_000_000_000).alias("seq"),
        "employee_id",
        "store_id",
        "role_id",
        "payee_id",
    )
    stations = dims.role_stations(t.role_shares)
    today = dt.date(2024, 4, 1)
    want = rows_of_spark(ch.sync_station_staff(None, feed, stations, today))
    _split_into_files(feed, f"{scratch}/feed", "staff", 4, ["employee_id", "seq"])
    got = staff.run_staff_stream(spark, f"{scratch}/feed", f"{scratch}/state", stations, today, max_files_per_trigger=1, buckets=4)
    assert rows_of_spark(got.select(*ch.STAFF_COLUMNS)) == want


def test_text_punch_stream_equals_batch(spark, small, scratch):
    feed_df = Tables(spark, small).punch_feed
    want = rows_of_spark(
        ro.insert_punches(feed_df).groupBy(*ro.PUNCH_KEY).agg(F.to_date(F.max("received_at")).alias("load_date"))
    )
    text = feed_df.select(*[F.col(c).cast("string") for c in feed_df.columns])
    for i, part in enumerate(text.randomSplit([0.5, 0.3, 0.2], seed=7)):
        part.coalesce(1).write.option("header", "true").option("emptyValue", "").csv(f"{scratch}/staging{i}")
        [f] = [x for x in os.listdir(f"{scratch}/staging{i}") if x.endswith(".csv")]
        os.makedirs(f"{scratch}/feed", exist_ok=True)
        os.rename(f"{scratch}/staging{i}/{f}", f"{scratch}/feed/punches{i}.csv")
    got = punches.run_punch_stream(
        spark, f"{scratch}/feed", f"{scratch}/state", "*.csv", max_files_per_trigger=1, buckets=4, text=True
    )
    assert rows_of_spark(got.select(*ro.PUNCH_KEY, "load_date")) == want


def test_roster_rebuild_twice_is_the_same(spark, small):
    from crewpay.plans.attendance import LOAD_DATE, roster_of

    t = Tables(spark, small)
    span = Span(dt_date(2024, 2, 1), dt_date(2024, 2, 10))
    roster = roster_of(t, span)
    history = ro.upsert_punches(None, t.punch_feed, LOAD_DATE)
    scope = t.role_shares.select("store_id").distinct().limit(1).withColumn("work_date", F.lit(dt_date(2024, 2, 3)))
    once = ro.rebuild_roster(roster, t.role_shares, t.positions, t.rest_days, history, scope, span)
    twice = ro.rebuild_roster(once, t.role_shares, t.positions, t.rest_days, history, scope, span)
    assert rows_of_spark(once) == rows_of_spark(twice)
    outside = roster.join(scope, ["store_id", "work_date"], "left_anti")
    assert rows_of_spark(once.join(scope, ["store_id", "work_date"], "left_anti")) == rows_of_spark(outside)


def test_streams_read_tables_stored_as_directories(spark, small, scratch):
    from crewpay.plans import feeds

    folder = f"{scratch}/tables"
    Tables(spark, small).control_changes.repartition(3).write.parquet(f"{folder}/control_changes.parquet")
    Tables(spark, small).punch_feed.repartition(3).write.parquet(f"{folder}/punch_feed.parquet")
    got = feeds.control_history_stream(spark, f"file://{folder}")
    want = ch.history_from_changes(ch.distinct_changes(Tables(spark, small).control_changes))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert feeds.punch_stream_merge(spark, f"file://{folder}").count() == feeds.punch_stream_merge(spark, small).count()


def orders_of(t):
    """Live orders taken from the facts themselves, for the test."""
    return (
        t.txns.filter("product_id IS NOT NULL AND sales_order_id IS NOT NULL")
        .select("sales_order_id", "product_id", "unit_id")
        .distinct()
        .withColumn("removed_date", F.lit(dt_date(2200, 1, 1)))
    )


def test_closing_days_in_a_row_and_one_again(spark, small, scratch):
    import datetime as dt

    from crewpay.plans.daily import close_day

    t = Tables(spark, small)
    out, orders = f"{scratch}/out", orders_of(t)
    days = [dt.date(2024, 3, 11), dt.date(2024, 3, 12), dt.date(2024, 3, 13)]

    def close(day):
        close_day(spark, small, orders, day, out, dt.datetime(2024, 3, 14, 2))
        return spark.read.parquet(f"{out}/crediting/assignments").where("txn_id is not null")

    for day in days:
        close(day)
    # A credit of another unit, made up for the test, must outlive a rerun.
    path = f"{out}/crediting/assignments"
    one = spark.read.parquet(path).where(F.col("txn_date") == days[1]).where("txn_id is not null and type_tag is null")
    one.limit(1).withColumn("unit_id", F.lit(77).cast("long")).checkpoint().write.mode("append").partitionBy("txn_date").parquet(path)
    before = rows_of_spark(spark.read.parquet(path).where("txn_id is not null").select("txn_date", "employee_id", "unit_id", "type_tag"))
    credits = close(days[1])
    assert rows_of_spark(credits.select("txn_date", "employee_id", "unit_id", "type_tag")) == before
    assert credits.where("unit_id = 77").count() == 1

    facts = spark.read.parquet(f"{out}/crediting/facts").where("txn_id is not null")
    assert facts.count() == facts.select("txn_id").distinct().count()
    assert facts.where("original_date is not null").count() > 0
    assert credits.join(facts, ["txn_id", "txn_date"], "left_anti").isEmpty()
    shares = spark.read.parquet(f"{out}/shares").groupBy("employee_id", F.col("work_date").alias("original_date"))
    stamped = credits.where("type_tag is not null").join(shares.agg(F.collect_set("share").alias("shares")), ["employee_id", "original_date"])
    assert stamped.where("participation is not null and not array_contains(shares, cast(participation * 100 as decimal(38, 10)))").isEmpty()


def test_closing_a_day_twice_gives_the_same_tables(spark, small, scratch):
    import datetime as dt

    from crewpay.plans.daily import close_day

    t = Tables(spark, small)
    orders = orders_of(t)
    day, now = dt.date(2024, 3, 12), dt.datetime(2024, 3, 13, 2)

    def close():
        # Indicators get new transaction ids, and set numbers made from them.
        tables = close_day(spark, small, orders, day, f"{scratch}/out", now)
        is_new = F.col("type_tag").isNotNull()
        for name in ("txn_id", "set_number"):
            tables["assignments"] = tables["assignments"].withColumn(name, F.when(~is_new, F.col(name)))
        return {k: rows_of_spark(v) for k, v in tables.items()}

    first, again = close(), close()
    assert first == again
    assert sum(first["shares"].values()) == sum(first["roster"].values()) > 0
    assert spark.read.parquet(f"{scratch}/out/roster").count() == sum(first["roster"].values())


def test_roster_table_rebuild_touches_only_the_scope(spark, small, scratch):
    from crewpay.plans.attendance import LOAD_DATE, rebuild_roster_table, roster_of, write_daily_roster

    t = Tables(spark, small)
    span = Span(dt_date(2024, 2, 1), dt_date(2024, 2, 5))
    path = f"{scratch}/roster"
    seeded = rows_of_spark(write_daily_roster(spark, roster_of(t, span), path))
    history = ro.upsert_punches(None, t.punch_feed, LOAD_DATE)
    scope = t.role_shares.select("store_id").distinct().withColumn("work_date", F.lit(dt_date(2024, 2, 3)))
    once = rows_of_spark(rebuild_roster_table(spark, t, path, history, scope))
    twice = rows_of_spark(rebuild_roster_table(spark, t, path, history, scope))
    assert once == twice
    other_days = {k: v for k, v in seeded.items() if k[3] != dt_date(2024, 2, 3)}
    assert {k: v for k, v in once.items() if k[3] != dt_date(2024, 2, 3)} == other_days


def test_a_date_without_new_credits_is_emptied(spark, small, scratch):
    t = Tables(spark, small)
    day = Span(crediting.RUN_DATE, crediting.RUN_DATE)
    fresh = crediting.cr.daily_assignments(t.txns, t.product_factors, attendance.roster_of(t, day), day)
    path = f"{scratch}/assignments"
    assert crediting.replace_assignments(spark, fresh, path, day).count() > 0
    assert crediting.replace_assignments(spark, fresh.limit(0), path, day).count() == 0


def test_a_bucket_without_staff_is_emptied(spark, small, scratch):
    import datetime as dt

    from crewpay.operators import dimensions as dims
    from crewpay.streaming import staff

    shares = Tables(spark, small).role_shares
    role = shares.first()
    # One person made up for the test, who is placed and then leaves.
    rows = [(1, "900001", role.store_id, role.role_id, "P1"), (2, "900001", role.store_id, role.role_id, None)]
    sink = staff.staff_sink(spark, scratch, dims.role_stations(shares), dt.date(2024, 4, 1), buckets=2)
    left = []
    for batch, row in enumerate(rows):
        sink(spark.createDataFrame([row], staff.EMPLOYEE_FEED), batch)
        left.append(staff.current_table(spark, f"{scratch}/staff").count())
    assert left[0] > 0 and left[1] == 0


def test_a_repeated_change_is_skipped_whatever_its_key(spark, small, scratch):
    changes = Tables(spark, small).control_changes.limit(20)
    sink = control.history_sink(spark, scratch, buckets=4)
    sink(changes, 0)
    before = spark.read.parquet(f"{scratch}/history").where("seq is not null").count()
    # A copy of an applied change under a store made up for the test.
    sink(changes.limit(1).withColumn("after", F.col("after").withField("store_id", F.lit(987654))), 1)
    assert spark.read.parquet(f"{scratch}/history").where("seq is not null").count() == before


def test_a_change_without_a_number_is_left_out_of_the_history(spark, small, scratch):
    changes = Tables(spark, small).control_changes.limit(20)
    # A change made up for the test: a copy whose number is missing.
    unnumbered = changes.limit(1).withColumn("seq", F.lit(None).cast("long"))
    control.history_sink(spark, scratch, buckets=4)(changes.unionByName(unnumbered), 0)
    history = spark.read.parquet(f"{scratch}/history").where("action is not null")
    assert rows_of_spark(history.select("seq")) == rows_of_spark(changes.select("seq"))
