"""Visit analytics over accepted clickstream events: sessions, funnels,
products, searches and baskets.

All inputs are accepted events taken once per ``msg_id``. Grouping keys
such as product and user are skewed (twenty very popular products, one
cookie shared by many devices), so aggregations rely on partial
aggregation before the shuffle, distinct counts on Spark's two-level
distinct aggregation, and sessions on the bucketed sessionizer.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ..functions.times import utc_date
from ..operators.sessions import sessionize
from ..session import cut_lineage, ensure_checkpoint_dir
from .clickstream import accepted_events, checkout_rows, routed_hits

STAGES = ["browse", "cart", "basket", "delivery", "payment", "checkout"]
STEP_ORDER = {"FirstStep": 1, "DeliverySelectionStep": 2, "PaymentSelectionStep": 3, "Checkout": 4}


def _event_stage() -> F.Column:
    r, step = F.col("route"), F.col("STEP")
    return (
        F.when(r.isin("product_list", "product_details", "search"), 1)
        .when(r == "add_to_cart", 2)
        .when((r == "basket") & (step == "FirstStep"), 3)
        .when((r == "basket") & (step == "DeliverySelectionStep"), 4)
        .when((r == "basket") & (step == "PaymentSelectionStep"), 5)
        .when((r == "basket") & (step == "Checkout"), 6)
    )


def _step_order() -> F.Column:
    expr = None
    for name, k in STEP_ORDER.items():
        expr = F.when(F.col("STEP") == name, k) if expr is None else expr.when(F.col("STEP") == name, k)
    return expr


def session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events of known users with a readable time, each with its
    ``session_index`` (30-minute inactivity gap)."""
    ev = accepted_events(spark, tables_dir).filter(F.col("USER_ID").isNotNull() & F.col("receive_time").isNotNull())
    return sessionize(ev, "USER_ID", "receive_time", gap_seconds=1800)


def pixel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user session with its event counts."""
    s = session_events(spark, tables_dir)
    return s.groupBy(F.col("USER_ID").alias("user_id"), "session_index").agg(
        F.min("receive_time").alias("session_start"),
        F.max("receive_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("route") == "product_details", 1)).alias("product_views"),
        F.count(F.when(F.col("route") == "add_to_cart", 1)).alias("add_to_carts"),
        F.count(F.when((F.col("route") == "basket") & (F.col("STEP") == "Checkout"), 1)).alias("checkouts"),
    )


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching each of the six funnel stages, with conversion."""
    s = session_events(spark, tables_dir)
    reach = s.groupBy("USER_ID", "session_index").agg(F.max(_event_stage()).alias("_max"))
    counts = reach.agg(*[F.count(F.when(F.col("_max") >= i + 1, 1)).alias(n) for i, n in enumerate(STAGES)])
    stacked = counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(n).alias("sessions")) for i, n in enumerate(STAGES)])
        )
    )
    prev = F.lag("sessions").over(Window.orderBy("stage_order"))
    return stacked.select(
        "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        "sessions",
        F.when(prev > 0, F.col("sessions") / prev).alias("rate"),
    )


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day and site at each funnel stage."""
    ev = accepted_events(spark, tables_dir).filter(F.col("USER_ID").isNotNull() & F.col("receive_time").isNotNull())
    r, step, u = F.col("route"), F.col("STEP"), F.col("USER_ID")
    return ev.groupBy(utc_date(F.col("receive_time")).alias("day"), F.col("HOST_EXTENSION").alias("host_extension")).agg(
        F.count_distinct(F.when(r.isin("product_list", "product_details", "search"), u)).alias("browsers"),
        F.count_distinct(F.when(r == "add_to_cart", u)).alias("carters"),
        F.count_distinct(F.when((r == "basket") & (step == "FirstStep"), u)).alias("basket_starters"),
        F.count_distinct(F.when((r == "basket") & (step == "Checkout"), u)).alias("buyers"),
    )


def product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted product page views, once per message."""
    return accepted_events(spark, tables_dir).filter(F.col("route") == "product_details")


def top_viewed_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Daily top-k products by views, ties broken by product id."""
    v = product_views(spark, tables_dir).filter(F.col("receive_time").isNotNull())
    daily = v.groupBy(utc_date(F.col("receive_time")).alias("day"), F.col("PRODUCT_ID").alias("product_id")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("USER_ID").alias("viewers")
    )
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("product_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "product_id", "views", "viewers")


def product_cart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, add-to-carts and their ratio per product."""
    ev = accepted_events(spark, tables_dir).filter(F.col("route").isin("product_details", "add_to_cart"))
    g = ev.groupBy(F.col("PRODUCT_ID").alias("product_id")).agg(
        F.count(F.when(F.col("route") == "product_details", 1)).alias("views"),
        F.count(F.when(F.col("route") == "add_to_cart", 1)).alias("adds"),
    )
    return g.filter((F.col("views") > 0) | (F.col("adds") > 0)).select(
        "product_id", "views", "adds", F.when(F.col("views") > 0, F.col("adds") / F.col("views")).alias("rate")
    )


@pandas_udf(StringType())
def normalise_keywords(s: pd.Series) -> pd.Series:
    """NFC form, full-Unicode lower case, trimmed, inner white space runs
    collapsed to one space; empty results become null."""

    def one(x):
        if x is None:
            return None
        t = " ".join(unicodedata.normalize("NFC", x).lower().split())
        return t or None

    return s.map(one)


def search_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and distinct searchers per normalised search term."""
    r = routed_hits(spark, tables_dir).filter(F.col("route") == "search")
    ev = r.select("msg_id", "USER_ID", "KEYWORDS").dropDuplicates(["msg_id"]).filter(F.col("KEYWORDS").isNotNull())
    norm = ev.select("USER_ID", normalise_keywords(F.col("KEYWORDS")).alias("keywords")).filter(F.col("keywords").isNotNull())
    return norm.groupBy("keywords").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("USER_ID").alias("searchers"))


def basket_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that opened the basket but never checked out."""
    s = session_events(spark, tables_dir).filter(F.col("route") == "basket").withColumn("_step", _step_order())
    g = s.groupBy(F.col("USER_ID").alias("user_id"), "session_index").agg(
        F.max(F.when(F.col("_step") == 4, 1).otherwise(0)).alias("_has_checkout"),
        F.max(F.when(F.col("_step") < 4, F.col("_step"))).alias("_furthest"),
        F.max(F.when(F.col("_step") < 4, F.struct("receive_time", "_step", "PRICE", "PRODUCT_NUMBER"))).alias("_last"),
    )
    names = {v: k for k, v in STEP_ORDER.items()}
    last_step = None
    for k, n in names.items():
        last_step = F.when(F.col("_furthest") == k, n) if last_step is None else last_step.when(F.col("_furthest") == k, n)
    return g.filter((F.col("_has_checkout") == 0) & F.col("_furthest").isNotNull()).select(
        "user_id",
        "session_index",
        last_step.alias("last_step"),
        F.col("_last.PRICE").alias("basket_value"),
        F.col("_last.PRODUCT_NUMBER").alias("products"),
    )


def breadcrumb_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing views and viewers per breadcrumb node, rolled up over levels."""
    cats = [f"CATEGORY_{i}" for i in range(1, 7)]
    r = routed_hits(spark, tables_dir).filter(F.col("route") == "product_list")
    rows = r.select("msg_id", "USER_ID", *cats).dropDuplicates(["msg_id"])
    arr = F.array(*[F.col(c) for c in cats])
    # number of leading non-null levels
    first_null = F.array_position(F.transform(arr, lambda x: x.isNull()), True)
    depth = F.when(first_null == 0, F.lit(6)).otherwise(first_null - 1)
    nodes = rows.select(
        "USER_ID", F.explode(F.sequence(F.lit(1), F.greatest(depth, F.lit(1)))).alias("level"), arr.alias("_a"), depth.alias("_d")
    ).filter(F.col("level") <= F.col("_d"))
    paths = nodes.select("USER_ID", F.col("level").cast("int").alias("level"), F.array_join(F.slice("_a", 1, F.col("level")), "|").alias("path"))
    return paths.groupBy("path", "level").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("USER_ID").alias("viewers")).select(
        "path", "level", "views", "viewers"
    )


def pairs_within(items: DataFrame, keys: list[str], block: int = 64, where: Column | None = None) -> DataFrame:
    """Every unordered pair ``(product_a, product_b)`` of different values of ``p`` that a group of the distinct rows ``items`` holds.

    A group's products are cut into blocks of about ``block``; every pair of blocks is its own join key, so a
    huge group spreads its pairs over many tasks instead of one. ``where`` is a condition on ``a`` and ``b``, in either order,
    that a pair must meet; others are dropped as they are made."""
    sizes = items.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("_nb"))
    items = items.join(sizes, keys).withColumn("_blk", F.pmod(F.xxhash64("p"), F.col("_nb")).cast("int"))
    # each product joins every block pair that contains its block
    rep = items.select(*keys, "p", "_blk", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_other"))
    rep = rep.select(*keys, "p", "_blk", F.least("_blk", "_other").alias("_b1"), F.greatest("_blk", "_other").alias("_b2"))
    left = rep.filter(F.col("_blk") == F.col("_b1")).select(*keys, "_b1", "_b2", F.col("p").alias("a"))
    right = rep.filter(F.col("_blk") == F.col("_b2")).select(*keys, "_b1", "_b2", F.col("p").alias("b"))
    # within one block each pair shows up in both orders, across two blocks once
    once = (F.col("_b1") != F.col("_b2")) | (F.col("a") < F.col("b"))
    pairs = left.join(right, [*keys, "_b1", "_b2"]).filter(once if where is None else where & once)
    return pairs.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


#: Sessions with more products than this are wide; at most as many as a long has bits are treated so
WIDE, MOST_WIDE = 256, 64


def pairs_seen_together(items: DataFrame, keys: list[str], least: int, block: int = 64, wide: int = WIDE) -> DataFrame:
    """Pairs ``(product_a, product_b)`` of values of ``p`` that at least ``least`` groups of the distinct rows ``items`` hold, with
    the number of these ``groups``. ``items`` is read several times.

    A cookie that many devices share can view thousands of products in one session, and nearly all of their pairs
    occur nowhere else. So the pairs of the widest groups are not written out. Each product carries a bit for
    every wide group that holds it: two products are together in as many of them as they have bits in common. Only
    pairs that a narrow group or two wide ones hold are made."""
    sizes = items.groupBy(*keys).count().filter(F.col("count") > wide)
    widest = sizes.orderBy(F.desc("count"), *keys).limit(MOST_WIDE if least > 1 else 0).drop("count").collect()
    bits = [(*row, 1 << i if i < 63 else -(1 << 63)) for i, row in enumerate(widest)]
    bits = items.sparkSession.createDataFrame(bits, items.select(*keys).schema.add("_bit", "long"))
    items = items.join(F.broadcast(bits), keys, "left")
    # a product in fewer groups can't be in a pair that counts
    products = items.groupBy("p").agg(F.count("*").alias("_n"), F.coalesce(F.bit_or("_bit"), F.lit(0)).alias("_wide")).filter(F.col("_n") >= least)
    marked = F.struct("p", "_wide").alias("p")
    shared = lambda a, b: F.bit_count(F.col(f"{a}._wide").bitwiseAND(F.col(f"{b}._wide")))
    narrow = pairs_within(items.filter("_bit is null").join(products, "p").select(*keys, marked), keys, block)
    both = pairs_within(products.filter(F.bit_count("_wide") > 1).select(F.lit(0).alias("_all"), marked), ["_all"], 4096, shared("a", "b") > 1)
    pairs = narrow.withColumn("_narrow", F.lit(1)).unionByName(both.withColumn("_narrow", F.lit(0)))
    pairs = pairs.select(F.col("product_a.p").alias("product_a"), F.col("product_b.p").alias("product_b"), "_narrow", shared("product_a", "product_b").alias("_shared"))
    groups = F.sum("_narrow") + F.max("_shared")
    return pairs.groupBy("product_a", "product_b").agg(groups.alias("groups")).filter(F.col("groups") >= least)


def co_viewed_pairs(spark: SparkSession, tables_dir: str, min_sessions: int = 2, block: int = 64) -> DataFrame:
    """Product pairs viewed in the same session, counted once per session."""
    s = session_events(spark, tables_dir).filter((F.col("route") == "product_details") & F.col("PRODUCT_ID").isNotNull())
    items = cut_lineage(s.select("USER_ID", "session_index", F.col("PRODUCT_ID").alias("p")).distinct())
    return pairs_seen_together(items, ["USER_ID", "session_index"], min_sessions, block).withColumnRenamed("groups", "sessions")


def basket_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same order, with the number of such orders.

    An order's products are the distinct ids over all its checkout pages, so reloads count once."""
    ensure_checkpoint_dir(spark)
    rows = routed_hits(spark, tables_dir).filter((F.col("route") == "basket") & (F.col("STEP") == "Checkout") & F.col("ORDER_ID").isNotNull())
    items = rows.select("ORDER_ID", F.explode(F.split("PRODUCT_IDS", "[|]", -1)).alias("p")).filter("p != ''").distinct().checkpoint()
    return pairs_within(items, ["ORDER_ID"]).groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))


def category_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views attributed to each current category of the product.

    Views are reduced to per-product counts and distinct (product, user)
    pairs before the join, so popular products do not skew it."""
    from .catalogue import current_mapping

    v = product_views(spark, tables_dir).select("PRODUCT_ID", "USER_ID")
    per_product = v.groupBy("PRODUCT_ID").agg(F.count(F.lit(1)).alias("n"))
    viewers = v.filter(F.col("USER_ID").isNotNull()).select("PRODUCT_ID", "USER_ID").distinct()
    cats = current_mapping(spark, tables_dir).select(F.col("productId").alias("PRODUCT_ID"), "categoryId", "arbo").distinct()
    views = per_product.join(cats, "PRODUCT_ID", "left").groupBy("categoryId", "arbo").agg(F.sum("n").alias("views"))
    users = viewers.join(cats, "PRODUCT_ID", "left").groupBy("categoryId", "arbo").agg(F.count_distinct("USER_ID").alias("viewers"))
    same = views["categoryId"].eqNullSafe(users["categoryId"]) & views["arbo"].eqNullSafe(users["arbo"])
    out = views.join(users, same, "left")
    return out.select(
        views["categoryId"], views["arbo"], views["views"].cast("bigint").alias("views"),
        F.coalesce(users["viewers"], F.lit(0)).cast("bigint").alias("viewers"),
    )


def distinct_visitors_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC day and site."""
    ev = accepted_events(spark, tables_dir).filter(F.col("USER_ID").isNotNull() & F.col("receive_time").isNotNull())
    return ev.groupBy(utc_date(F.col("receive_time")).alias("day"), F.col("HOST_EXTENSION").alias("host_extension")).agg(
        F.approx_count_distinct("USER_ID", rsd).cast("double").alias("visitors")
    )


def basket_price_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate checkout price quantiles per site (rank error 1/accuracy)."""
    b = checkout_rows(spark, tables_dir)
    q = F.percentile_approx("PRICE", [0.5, 0.9, 0.99], accuracy)
    g = b.groupBy(F.col("HOST_EXTENSION").alias("host_extension")).agg(F.count(F.lit(1)).alias("checkouts"), q.alias("_q"))
    return g.select("host_extension", "checkouts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_products_approx(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Products taking at least ``phi`` of all product views.

    Per-product counts are exact (partial aggregation keeps the shuffle
    at one row per product and task), which is within any error bound."""
    v = product_views(spark, tables_dir)
    counts = v.groupBy(F.col("PRODUCT_ID").alias("product_id")).agg(F.count(F.lit(1)).alias("views"))
    n = counts.agg(F.sum("views")).first()[0] or 0
    return counts.filter(F.col("views") >= F.lit(phi * n)).select(
        "product_id", F.col("views").cast("double").alias("views"), (F.col("views") / F.lit(max(n, 1))).alias("share")
    )


def checkout_to_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web checkouts joined to carrier bookings by order id."""
    from ..functions.times import millis_instant
    from ..operators import shipments as sh
    from ..operators.quality import REJECT
    from .bookings import parsed_bookings

    c = checkout_rows(spark, tables_dir).filter(F.col("ORDER_ID").isNotNull())
    checkouts = c.groupBy(F.col("ORDER_ID").alias("order_id")).agg(F.min("receive_time").alias("checkout_time"))
    orders = sh.shipment_orders(parsed_bookings(spark, tables_dir), ["msg_id"]).filter(F.col(REJECT).isNull())
    booked = orders.groupBy(F.col("OrderId").alias("order_id")).agg(
        F.min(F.struct(millis_instant(F.col("Date")).alias("t"), F.col("msg_id"), F.col("CarrierName").alias("c"))).alias("_b")
    )
    out = checkouts.join(booked, "order_id", "left")
    hours = (F.unix_micros(F.col("_b.t")) - F.unix_micros("checkout_time")) / F.lit(3.6e9)
    return out.select(
        "order_id", "checkout_time", F.col("_b.t").alias("booked_at"), F.col("_b.c").alias("carrier_name"), hours.alias("hours")
    )
