from pyspark.sql import functions as F

from feedforge.operators import pixel as px
from feedforge.plans import feeds
from feedforge.plans.clickstream import pixel_feed


def test_reject_summary_counts_each_rejected_message_once(spark, sf001):
    summary = feeds.feed_reject_summary(spark, sf001)
    got = summary.filter(F.col("source") == "pixel_hits").agg(F.sum("rejected")).first()[0]
    want = px.pixel_rejects(px.route_pixel(pixel_feed(spark, sf001))).select("msg_id").distinct().count()
    assert got == want > 0
    assert summary.filter((F.col("share") <= 0) | (F.col("share") > 1)).count() == 0
