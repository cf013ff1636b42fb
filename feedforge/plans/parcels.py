"""Parcel-tracking queries over the tracking stream and export files.

Tracking rows come from two inputs that append to one table: messages
(one booking or a list) and export files (many bookings). Parcel
analytics take their distinct events: rows equal in all six columns are
one event. Grouping is by consignment, which is high-cardinality and
evenly spread; the partial aggregation before each shuffle keeps the
exchanged rows narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_spaces
from ..functions.times import tracking_instant
from ..operators import tracking as tr
from ..operators.quality import REJECT
from ..operators.sessions import previous_in_key
from ..operators.windows import sliding_windows
from ..sources.feeds import TRACKING_FILES_SCHEMA, read_messages, read_table

FEED = "tracking_feed"
FILES = "tracking_files"
FINAL_STATUSES = ("delivered", "returned to sender")


def tracking_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir, FEED)


def tracking_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILES, TRACKING_FILES_SCHEMA)


def tracking_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per booking record of each tracking message."""
    b = tr.tracking_bookings(tracking_feed(spark, tables_dir))
    return b.select("msg_id", "publish_time", "position", "bookingId", "consignmentNumber", "has_histories", "history_count")


def tracking_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking id and consignment number of every booking record."""
    return tr.tracking_headers(tr.tracking_bookings(tracking_feed(spark, tables_dir)))


def stream_tracking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking table rows from the message feed."""
    return tr.tracking_history(tr.tracking_bookings(tracking_feed(spark, tables_dir)))


def file_tracking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking table rows from the export files."""
    return tr.tracking_history(tr.file_bookings(tracking_files(spark, tables_dir)))


def tracking_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking messages without a usable booking, and bookings without a
    history wrapper."""
    return tr.tracking_rejects(tracking_feed(spark, tables_dir))


def tracking_sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both one-minute windows, sliding every 30 seconds, of each message."""
    return sliding_windows(tracking_feed(spark, tables_dir).select("msg_id", "publish_time"), size="1 minute", slide="30 seconds")


def tracking_xml_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsing record of the export files as a standalone booking
    document that the message job reads back to the same values."""
    recs = tr.file_records(tracking_files(spark, tables_dir)).filter(F.col("_b").isNotNull())
    return recs.select(tr.booking_xml(F.col("_b")).alias("value"))


def booking_republish_messages(spark: SparkSession, tables_dir: str, fmt: str = "text") -> DataFrame:
    """Every parsing record of the export files rendered as one message:
    the text form by default, or a booking document with ``fmt='xml'``."""
    recs = tr.file_records(tracking_files(spark, tables_dir)).filter(F.col("_b").isNotNull())
    render = tr.booking_xml if fmt == "xml" else tr.booking_text
    return recs.select(render(F.col("_b")).alias("value"))


# --- parcel analytics ---------------------------------------------------------


def tracking_events(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris", files: bool = True) -> DataFrame:
    """Distinct tracking events with their instant and normalised status."""
    rows = stream_tracking_rows(spark, tables_dir)
    if files:
        rows = rows.unionByName(file_tracking_rows(spark, tables_dir))
    ev = rows.distinct()
    return ev.select(
        "*",
        tracking_instant(F.col("trackingStatusOccurred"), zone).alias("occurred"),
        F.lower(strip_spaces(F.col("trackingStatus"))).alias("status"),
    )


def latest_status(events: DataFrame) -> DataFrame:
    """Latest timed event per consignment (greatest time, then code, then
    status) and the consignment's distinct event count, in one
    aggregation over the events."""
    ev = events.filter(F.col("consignmentNumber").isNotNull())
    timed = F.when(F.col("occurred").isNotNull(), F.struct("occurred", "trackingCode", "status", "bookingId"))
    g = ev.groupBy(F.col("consignmentNumber").alias("consignment")).agg(
        F.count(F.lit(1)).alias("events"), F.max(timed).alias("_m")
    )
    return g.filter(F.col("_m").isNotNull()).select(
        "consignment",
        F.col("_m.bookingId").alias("booking_id"),
        F.col("_m.status").alias("status"),
        F.col("_m.trackingCode").alias("code"),
        F.col("_m.occurred").alias("occurred"),
        "events",
    )


def tracking_latest_status(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Current parcel status across the tracking stream and files."""
    return latest_status(tracking_events(spark, tables_dir, zone))


def tracking_status_transitions(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Counts of consecutive status pairs in each parcel's timed history."""
    ev = tracking_events(spark, tables_dir, zone).filter(F.col("consignmentNumber").isNotNull() & F.col("occurred").isNotNull())
    order = ["trackingCode", "status", "bookingId", "trackingStatus", "trackingStatusOccurred", "trackingFurtherDetails"]
    # a struct tells an earlier event without a status from no earlier event
    ev = ev.withColumn("event", F.struct("status"))
    pairs = previous_in_key(ev, "consignmentNumber", "occurred", order, "event", "before").filter(F.col("before").isNotNull())
    pairs = pairs.withColumn("from_status", F.col("before.status")).withColumn("to_status", F.col("event.status"))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("consignmentNumber").alias("consignments")
    )


def stalled_parcels(spark: SparkSession, tables_dir: str, threshold_hours: float = 72.0, as_of=None, zone: str = "Europe/Paris") -> DataFrame:
    """Parcels whose latest status is not final and idle beyond the threshold."""
    latest = tracking_latest_status(spark, tables_dir, zone)
    if as_of is None:
        # a single scalar: the latest event time over all parcels
        as_of = latest.agg(F.max("occurred")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp")
    idle = (F.unix_micros(as_of_col) - F.unix_micros("occurred")) / F.lit(3.6e9)
    return latest.filter(~F.coalesce("status", F.lit("")).isin(*FINAL_STATUSES) & (idle > F.lit(threshold_hours))).select(
        "consignment", "status", "occurred", idle.alias("hours_idle")
    )


def booking_tracking_reconciliation(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Booked versus tracked consignments, with event count and last status."""
    from ..operators import shipments as sh
    from .bookings import parsed_bookings

    booked = (
        sh.shipment_shipments(parsed_bookings(spark, tables_dir))
        .filter(F.col(REJECT).isNull())
        .select(F.col("CarrierConsignmentNumber").alias("consignment"))
        .distinct()
        .withColumn("booked", F.lit(True))
    )
    events = tracking_events(spark, tables_dir, zone)
    tracked = (
        events.filter(F.col("consignmentNumber").isNotNull())
        .groupBy(F.col("consignmentNumber").alias("consignment"))
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("tracked", F.lit(True))
    )
    last = latest_status(events).select("consignment", F.col("status").alias("last_status"))
    out = booked.join(tracked, "consignment", "full_outer").join(last, "consignment", "left")
    return out.select(
        "consignment",
        F.coalesce("booked", F.lit(False)).alias("booked"),
        F.coalesce("tracked", F.lit(False)).alias("tracked"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "last_status",
    )


def booked_consignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booked consignment with the time, carrier and service of its earliest booking."""
    from ..functions.times import millis_instant
    from ..operators import shipments as sh
    from .bookings import parsed_bookings

    docs = parsed_bookings(spark, tables_dir)
    orders = sh.shipment_orders(docs, ["msg_id"]).filter(F.col(REJECT).isNull()).select(
        "msg_id", millis_instant(F.col("Date")).alias("booked_at"), F.col("CarrierName").alias("carrier_name"), F.col("CarrierServiceName").alias("service")
    )
    ships = sh.shipment_shipments(docs, ["msg_id"]).filter(F.col(REJECT).isNull()).select(
        "msg_id", F.col("CarrierConsignmentNumber").alias("consignment")
    )
    first = ships.join(orders, "msg_id").groupBy("consignment").agg(F.min(F.struct("booked_at", "msg_id", "carrier_name", "service")).alias("_b"))
    return first.select("consignment", "_b.booked_at", "_b.carrier_name", "_b.service")


def first_deliveries(events: DataFrame) -> DataFrame:
    """The first delivery of each consignment that has one."""
    delivered = events.filter((F.col("status") == "delivered") & F.col("occurred").isNotNull() & F.col("consignmentNumber").isNotNull())
    return delivered.groupBy(F.col("consignmentNumber").alias("consignment")).agg(F.min("occurred").alias("delivered_at"))


def delivery_lead_time(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Hours from booking to first delivery scan per consignment."""
    out = booked_consignments(spark, tables_dir).join(first_deliveries(tracking_events(spark, tables_dir, zone)), "consignment")
    lead = (F.unix_micros("delivered_at") - F.unix_micros("booked_at")) / F.lit(3.6e9)
    return out.select("consignment", "carrier_name", "service", "booked_at", "delivered_at", lead.alias("lead_hours"))


# Expected-result SQL (DuckDB): both one-minute windows, sliding every 30 seconds,
# that hold each message.
TRACKING_SLIDING_WINDOWS_SQL = """
WITH b AS (SELECT msg_id, publish_time, (epoch_us(publish_time) // 30000000) * 30 AS s FROM tracking_feed)
SELECT msg_id, publish_time, to_timestamp(s + o) AS window_start, to_timestamp(s + o + 60) AS window_end
FROM b, (VALUES (-30), (0)) AS shifts(o)
"""


def delivery_lead_time_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lead hours per carrier and
    service (rank error 1/accuracy); the group counts are exact."""
    lead = delivery_lead_time(spark, tables_dir)
    g = lead.groupBy("carrier_name", "service").agg(
        F.count(F.lit(1)).alias("parcels"), F.percentile_approx("lead_hours", [0.5, 0.9], accuracy).alias("_q")
    )
    return g.select("carrier_name", "service", "parcels", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def tracking_dwell_times(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris", accuracy: int = 10000) -> DataFrame:
    """Hours parcels spend in each normalised status before their next
    timed event, over the distinct events of stream and files: per status,
    the number of such stays, distinct consignments, mean hours and
    approximate median and 90th percentile (rank error 1/accuracy). A
    parcel's last event has no next event and no stay."""
    ev = tracking_events(spark, tables_dir, zone).filter(F.col("consignmentNumber").isNotNull() & F.col("occurred").isNotNull())
    order = ["trackingCode", "status", "bookingId", "trackingStatus", "trackingStatusOccurred", "trackingFurtherDetails"]
    ev = ev.withColumn("_stay", F.struct("status", "occurred"))
    pairs = previous_in_key(ev, "consignmentNumber", "occurred", order, "_stay", "_prev").filter(F.col("_prev").isNotNull())
    hours = (F.unix_micros("occurred") - F.unix_micros(F.col("_prev.occurred"))) / F.lit(3.6e9)
    stays = pairs.select(F.col("_prev.status").alias("status"), "consignmentNumber", hours.alias("hours"))
    g = stays.groupBy("status").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("consignmentNumber").alias("consignments"),
        F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("status", "stays", "consignments", "mean_hours", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
