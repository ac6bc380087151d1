"""Feed files read as text give the same rows as the typed table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crewpay.operators import roster as ro
from crewpay.sources import Tables
from crewpay.sources.feeds import read_punch_feed_text
from support import rows_of_spark


def test_text_feed_round_trip(spark, small):
    feed = Tables(spark, small).punch_feed
    folder = tempfile.mkdtemp(prefix="crewpay-feed-")
    text = feed.select(*[F.col(c).cast("string") for c in feed.columns])
    text.write.mode("overwrite").option("header", "true").option("emptyValue", "").csv(f"{folder}/feed")
    back = read_punch_feed_text(spark, f"{folder}/feed")
    assert rows_of_spark(ro.insert_punches(back).select(*ro.PUNCH_KEY)) == rows_of_spark(
        ro.insert_punches(feed).select(*ro.PUNCH_KEY)
    )
    assert back.count() == feed.count()


def test_views_answer_sql(spark, small):
    from crewpay.plans.attendance import roster_of
    from crewpay.sources.views import register_views

    names = register_views(spark, small, prefix="v_")
    assert "v_daily_roster" in names and "v_txns" in names
    by_sql = spark.sql("SELECT store_id, count(*) AS n FROM v_daily_roster WHERE is_present GROUP BY store_id")
    by_api = roster_of(Tables(spark, small)).filter("is_present").groupBy("store_id").count()
    assert rows_of_spark(by_sql) == rows_of_spark(by_api)
