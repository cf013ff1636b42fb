"""Carrier booking queries over the shipment feed.

Parsing is narrow and map-only; each message is parsed once and the four
tables are flattened from that one parse. Analytics that take messages
once per ``msg_id`` deduplicate the parsed, narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import millis_instant, utc_date
from ..operators import manifests as mf
from ..operators import shipments as sh
from ..operators.quality import REJECT
from ..operators.windows import tumbling_windows
from ..session import ensure_checkpoint_dir
from ..sources.feeds import read_messages

FEED = "shipment_feed"


def parsed_bookings(spark: SparkSession, tables_dir: str, namespace: str = sh.NAMESPACE, zone: str = "UTC") -> DataFrame:
    return sh.parse_bookings(read_messages(spark, tables_dir, FEED), namespace, zone)


def shipment_documents(spark: SparkSession, tables_dir: str, namespace: str = sh.NAMESPACE) -> DataFrame:
    """Whether each message is an accepted booking response, with its keys."""
    return parsed_bookings(spark, tables_dir, namespace).select(
        "msg_id", "publish_time", "accepted", "order_id", "status_code", "status_timestamp"
    )


def shipment_dates(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Normalised status timestamp of each accepted document."""
    return parsed_bookings(spark, tables_dir, zone=zone).filter("accepted").select("msg_id", "publish_time", "status_timestamp", "date")


def shipment_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing wrapper check of each dated document."""
    d = parsed_bookings(spark, tables_dir).filter(F.col("accepted") & F.col("date").isNotNull())
    return d.select("msg_id", "publish_time", "complete")


def _written(rows: DataFrame, spec) -> DataFrame:
    return rows.filter(F.col(REJECT).isNull()).select(*[F.col(f.name).cast(f.type) for f in spec.fields])


def shipment_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders table rows."""
    return _written(sh.shipment_orders(parsed_bookings(spark, tables_dir)), sh.ORDERS)


def shipment_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments table rows."""
    return _written(sh.shipment_shipments(parsed_bookings(spark, tables_dir)), sh.SHIPMENTS)


def shipment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels table rows."""
    return _written(sh.shipment_labels(parsed_bookings(spark, tables_dir)), sh.LABELS)


def shipment_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details table rows."""
    return _written(sh.shipment_details(parsed_bookings(spark, tables_dir)), sh.DETAILS)


def shipment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages and refused table rows, with payload and reason."""
    return sh.shipment_rejects(parsed_bookings(spark, tables_dir))


def shipment_booking_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested JSON message per booked document."""
    return sh.shipment_json(parsed_bookings(spark, tables_dir))


def shipment_tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2-minute window of every booking message by publish time."""
    return tumbling_windows(read_messages(spark, tables_dir, FEED).select("msg_id", "publish_time"), size="2 minutes")


def manifest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-field manifest lines of the booking feed."""
    return mf.manifest_events(read_messages(spark, tables_dir, FEED))


def manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifests table rows."""
    return mf.manifest_rows(mf.manifest_events(read_messages(spark, tables_dir, FEED)))


def manifest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat JSON message per manifest line."""
    return mf.manifest_json(mf.manifest_events(read_messages(spark, tables_dir, FEED)))


# --- analytics over the written booking tables --------------------------------


def written_facts(spark: SparkSession, tables_dir: str, once: bool = True) -> DataFrame:
    """Written rows of the four booking tables as typed facts, from one
    parse; with ``once`` each message counts once (copies are identical,
    so a fact is identified by message id and place)."""
    f = sh.booking_facts(parsed_bookings(spark, tables_dir)).filter((F.col("kind") != "message") & F.col("reason").isNull())
    f = f.drop("value")
    return f.dropDuplicates(["msg_id", "idx"]) if once else f


def carrier_daily_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, orders, shipments, parcels and units per day, carrier and
    service; messages whose order row is refused take no part. One
    aggregation over the facts, which carry their document's carrier,
    service and date."""
    f = written_facts(spark, tables_dir).filter("order_ok")
    kind = F.col("kind")
    return f.groupBy(
        utc_date(millis_instant(F.col("date"))).alias("day"), F.col("carrier").alias("carrier_name"), F.col("service")
    ).agg(
        F.count(F.when(kind == "order", 1)).alias("bookings"),
        F.count_distinct(F.when(kind == "order", F.col("order_ref"))).alias("orders"),
        F.count(F.when(kind == "shipment", 1)).alias("shipments"),
        F.count_distinct(F.when(kind == "shipment", F.col("consignment"))).alias("parcels"),
        F.coalesce(F.sum(F.when(kind == "detail", F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
    )


def order_shipment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booked order: bookings, shipments, return shipments, lines, units.

    Details count for every order whose shipments name their shipment, in
    any message, so the facts are checkpointed once and read by both
    sides of that join instead of parsing the feed twice."""
    ensure_checkpoint_dir(spark)
    f = written_facts(spark, tables_dir).select("kind", "order_ref", "shipment_ref", "type", "quantity").checkpoint(eager=True)
    kind = F.col("kind")
    o = f.filter(kind == "order").groupBy(F.col("order_ref").alias("order_id")).agg(F.count(F.lit(1)).alias("bookings"))
    s = f.filter(kind == "shipment").select(F.col("order_ref").alias("order_id"), F.col("shipment_ref").alias("ShipmentId"), "type")
    s_stats = s.groupBy("order_id").agg(
        F.count_distinct("ShipmentId").alias("shipments"),
        F.count_distinct(F.when(F.col("type") == "shipmentReturn", F.col("ShipmentId"))).alias("return_shipments"),
    )
    d = f.filter(kind == "detail").groupBy(F.col("shipment_ref").alias("ShipmentId")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")
    )
    pairs = s.select("order_id", "ShipmentId").distinct()
    d_stats = pairs.join(d, "ShipmentId").groupBy("order_id").agg(F.sum("lines").alias("detail_lines"), F.sum("qty").alias("units"))
    out = o.join(s_stats, "order_id", "left").join(d_stats, "order_id", "left")
    return out.select(
        "order_id",
        "bookings",
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
        F.coalesce("return_shipments", F.lit(0)).cast("bigint").alias("return_shipments"),
        F.coalesce("detail_lines", F.lit(0)).cast("bigint").alias("detail_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


def return_shipment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of return shipments per carrier of the booking response."""
    ships = written_facts(spark, tables_dir).filter(F.col("kind") == "shipment")
    g = ships.groupBy(F.col("carrier").alias("carrier_name")).agg(
        F.count_distinct("shipment_ref").alias("shipments"),
        F.count_distinct(F.when(F.col("type") == "shipmentReturn", F.col("shipment_ref"))).alias("returns"),
    )
    return g.select("carrier_name", "shipments", "returns", (F.col("returns") / F.col("shipments")).alias("share"))


def ean_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and distinct orders per EAN. A detail's order is its
    document's order when the same message writes a shipments row for its
    shipment id: a window over one message's rows, no join."""
    f = written_facts(spark, tables_dir).filter(F.col("kind").isin("shipment", "detail"))
    w = Window.partitionBy("msg_id", "shipment_ref")
    f = f.withColumn("_shipped", F.max((F.col("kind") == "shipment").cast("int")).over(w))
    d = f.filter(F.col("kind") == "detail")
    return d.groupBy(F.col("ean")).agg(
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("_shipped") == 1, F.col("doc_order"))).alias("orders"),
    )


def shipment_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose parent key is missing from the parent table."""
    return sh.booking_orphans(written_facts(spark, tables_dir, once=False))


# Expected-result SQL (DuckDB): 2-minute windows aligned to the epoch.
SHIPMENT_TUMBLING_WINDOWS_SQL = """
SELECT msg_id, publish_time,
       to_timestamp((epoch_us(publish_time) // 120000000) * 120) AS window_start,
       to_timestamp((epoch_us(publish_time) // 120000000) * 120 + 120) AS window_end
FROM shipment_feed
"""
