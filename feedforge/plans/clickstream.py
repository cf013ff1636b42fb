"""Clickstream queries over the pixel feed.

Each function takes a Spark session and the folder holding the feed
tables, and returns a DataFrame. The parse is a narrow, map-only plan;
queries that count each message once deduplicate on ``msg_id`` after
projecting the few columns they need, so only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import rfc3339_instant, utc_date
from ..operators import pixel as px
from ..operators.quality import REJECT
from ..operators.windows import tumbling_windows
from ..sources.feeds import read_messages

FEED = "pixel_hits"


def pixel_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir, FEED)


def routed_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel message with its route, reason and table columns."""
    return px.route_pixel(pixel_feed(spark, tables_dir))


def pixel_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded URL parameters of each usable message, one row per key."""
    p = px.pixel_params(pixel_feed(spark, tables_dir)).filter(F.col(REJECT).isNull())
    return p.select("msg_id", "publish_time", F.explode("_params").alias("key", "value"))


def pixel_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform and country extension of each usable message."""
    h = px.pixel_hosts(pixel_feed(spark, tables_dir)).filter(F.col(REJECT).isNull())
    return h.select("msg_id", "publish_time", F.col("_host").alias("host"), "platform", "host_extension")


def pixel_page_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page type and basket step of messages on accepted hosts and templates."""
    c = px.pixel_classify(pixel_feed(spark, tables_dir)).filter(F.col(REJECT).isNull())
    return c.select("msg_id", "publish_time", "page_type", "basket_step", "platform", "host_extension")


def pixel_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide typed event per accepted message, before routing."""
    ev = px.pixel_events(pixel_feed(spark, tables_dir)).filter(F.col(REJECT).isNull())
    return ev.select("msg_id", "publish_time", *px.EVENT_COLUMNS)


def pixel_add_to_cart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-to-cart table: one row per accepted add-to-cart hit."""
    return px.pixel_table(routed_hits(spark, tables_dir), "add_to_cart")


def pixel_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket table: one row per accepted hit of the four checkout steps."""
    return px.pixel_table(routed_hits(spark, tables_dir), "basket")


def pixel_product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-details table: one row per accepted product page view."""
    return px.pixel_table(routed_hits(spark, tables_dir), "product_details")


def pixel_product_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-list table: one row per accepted category listing view."""
    return px.pixel_table(routed_hits(spark, tables_dir), "product_list")


def pixel_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search table: one row per accepted internal search results view."""
    return px.pixel_table(routed_hits(spark, tables_dir), "search")


def pixel_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reach none of the five tables, with payload and reason."""
    return px.pixel_rejects(routed_hits(spark, tables_dir))


def pixel_extended_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home, login and search-engine result pages of the extended routes."""
    return px.pixel_extended_events(pixel_feed(spark, tables_dir)).select(
        "msg_id", "publish_time", "page_type", "user_id", "user_agent", "host_extension", "platform", "date", "keywords", "is_serp"
    )


def pixel_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing classification by the referer's first path segment."""
    return px.pixel_landing_pages(pixel_feed(spark, tables_dir)).select("msg_id", "publish_time", "landing_type", "is_landing")


def pixel_tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-second window of every pixel message by publish time."""
    return tumbling_windows(pixel_feed(spark, tables_dir).select("msg_id", "publish_time"), size="10 seconds")


def accepted_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted events (routed to one of the five tables), once per
    ``msg_id``, with ``route`` and ``receive_time``. Copies of a message
    are equal, so any one may be kept; deduplication runs on the narrow
    projection only."""
    cols = columns or ["USER_ID", "HOST_EXTENSION", "PRODUCT_ID", "STEP", "PRICE", "PRODUCT_NUMBER", "ORDER_ID", "DATE"]
    r = routed_hits(spark, tables_dir).filter(F.col("route") != "rejects")
    narrow = r.select("msg_id", "publish_time", "route", *cols)
    return narrow.dropDuplicates(["msg_id"]).withColumn("receive_time", rfc3339_instant(F.col("DATE")))


def pixel_late_hits(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Accepted hits published more than ``threshold_seconds`` after the
    edge received them."""
    ev = accepted_events(spark, tables_dir, ["DATE"]).filter(F.col("receive_time").isNotNull())
    lag = (F.unix_micros("publish_time") - F.unix_micros("receive_time")) / F.lit(1e6)
    return ev.select("msg_id", "publish_time", "receive_time", lag.alias("lag_seconds"), "route").filter(
        F.col("lag_seconds") > F.lit(threshold_seconds)
    )


def daily_checkout_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts, distinct orders, revenue and products per UTC day and site."""
    b = checkout_rows(spark, tables_dir).filter(F.col("receive_time").isNotNull())
    return b.groupBy(utc_date(F.col("receive_time")).alias("day"), F.col("HOST_EXTENSION").alias("host_extension")).agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.count_distinct("ORDER_ID").alias("orders"),
        F.sum("PRICE").alias("revenue"),
        F.sum("PRODUCT_NUMBER").alias("products"),
    )


def checkout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket rows at the Checkout step, once per message."""
    cols = ["USER_ID", "HOST_EXTENSION", "STEP", "PRICE", "PRODUCT_NUMBER", "ORDER_ID", "PROMO_CODE", "SHIPPING_METHOD", "PAYMENT_METHOD", "DATE"]
    r = routed_hits(spark, tables_dir).filter((F.col("route") == "basket") & (F.col("STEP") == "Checkout"))
    return r.select("msg_id", "publish_time", *cols).dropDuplicates(["msg_id"]).withColumn(
        "receive_time", rfc3339_instant(F.col("DATE"))
    )


def promo_code_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts, distinct orders and revenue per promo code (null is a code)."""
    b = checkout_rows(spark, tables_dir)
    return b.groupBy(F.col("PROMO_CODE").alias("promo_code")).agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.count_distinct("ORDER_ID").alias("orders"),
        F.sum("PRICE").alias("revenue"),
        (F.sum("PRICE") / F.count(F.lit(1))).alias("avg_price"),
    )


def checkout_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of checkouts per shipping and payment method combination."""
    b = checkout_rows(spark, tables_dir)
    g = b.groupBy(F.col("SHIPPING_METHOD").alias("shipping_method"), F.col("PAYMENT_METHOD").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("checkouts")
    )
    # the total is taken over the grouped rows, one per method pair
    total = F.sum("checkouts").over(Window.partitionBy())
    return g.select("*", (F.col("checkouts") / total).alias("share"))


# Expected-result SQL (DuckDB): 10-second windows aligned to the epoch.
PIXEL_TUMBLING_WINDOWS_SQL = """
SELECT msg_id, publish_time,
       to_timestamp((epoch_us(publish_time) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(publish_time) // 10000000) * 10 + 10) AS window_end
FROM pixel_hits
"""
