"""Feed health: broker redeliveries across the four message feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.feeds import MESSAGE_FEEDS, read_table

# A feed with the same column layout as the message feeds: (msg_id, publish_time, value).
MESSAGE_SCHEMA = "msg_id bigint, publish_time timestamp, value string"


def redeliveries(feed: DataFrame, source: str) -> DataFrame:
    """Every ``msg_id`` delivered more than once, with its copy count,
    whether all copies are equal and the first publish time. Copies are
    compared through the least and greatest whole row, which the partial
    aggregation computes before the shuffle."""
    row = F.struct("publish_time", "value")
    g = feed.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min(row) == F.max(row)).alias("identical"),
        F.min("publish_time").alias("first_publish"),
    )
    return g.filter(F.col("copies") > 1).select(F.lit(source).alias("source"), "msg_id", "copies", "identical", "first_publish")


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries of the pixel, shipment, tracking and navigation feeds."""
    parts = [redeliveries(read_table(spark, tables_dir, name, MESSAGE_SCHEMA), name) for name in MESSAGE_FEEDS]
    return reduce(DataFrame.unionByName, parts)


# Expected-result SQL (DuckDB) over the raw feed tables (one view per feed), for tests.
DUPLICATE_MESSAGE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, msg_id, count(*) AS copies,
       count(DISTINCT (publish_time, value)) = 1 AS identical,
       min(publish_time) AS first_publish
FROM {name} GROUP BY msg_id HAVING count(*) > 1"""
    for name in MESSAGE_FEEDS
)


def feed_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per feed, UTC publish day and reason, with the
    share of that feed's messages on that day; copies of a message count
    once. A rising share flags a broken producer or a format change."""
    from ..functions.times import utc_date
    from ..operators import navigation as nv
    from ..operators import pixel as px
    from ..operators import shipments as sh
    from ..operators import tracking as tr
    from ..operators.quality import REJECT
    from ..sources.feeds import read_messages

    def feed(name: str) -> DataFrame:
        return read_messages(spark, tables_dir, name)

    # parse first, then drop copies on the narrow (id, time, reason) rows:
    # copies parse alike, and only small rows are shuffled
    parsed = {
        "pixel_hits": px.route_pixel(feed("pixel_hits")),
        "shipment_feed": sh.parse_bookings(feed("shipment_feed")),
        "tracking_feed": tr.tracking_records(feed("tracking_feed")),
        "nav_feed": nv.navigation_events(feed("nav_feed")),
    }
    parts = {k: v.select("msg_id", "publish_time", REJECT).dropDuplicates(["msg_id"]) for k, v in parsed.items()}
    tagged = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("source"), utc_date(F.col("publish_time")).alias("day"), REJECT) for name, df in parts.items()],
    )
    # one aggregation per feed pass; the day totals are summed over the
    # aggregated rows (one per reason and day), not over the messages
    counts = tagged.groupBy("source", "day", REJECT).agg(F.count(F.lit(1)).alias("n"))
    totals = F.sum("n").over(Window.partitionBy("source", "day"))
    return counts.select("*", totals.alias("messages")).filter(F.col(REJECT).isNotNull()).select(
        "source", "day", F.col(REJECT).alias("reason"), F.col("n").alias("rejected"), (F.col("n") / F.col("messages")).alias("share")
    )
