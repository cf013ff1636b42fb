"""From the web order to the parcel at the door: where orders stand, and which
carriers keep their promise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import shipments as sh
from ..operators.quality import REJECT
from ..session import ensure_checkpoint_dir
from ..sources.feeds import read_table
from .bookings import parsed_bookings
from .parcels import booked_consignments, first_deliveries, tracking_events
from .visits import checkout_to_booking

SERVICES_SCHEMA = "carrier_name string, service string, promised_hours long"


def order_fulfilment(spark: SparkSession, tables_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    """Every web order with its parcels, how far it has come and the hours until its last delivery.

    Return shipments are no parcels of an order. An order counts as delivered when all its parcels are."""
    orders = checkout_to_booking(spark, tables_dir).select("order_id", "checkout_time", "booked_at")
    shipments = sh.shipment_shipments(parsed_bookings(spark, tables_dir)).filter(F.col(REJECT).isNull() & (F.col("Type") != "shipmentReturn"))
    parcels = shipments.select(F.col("OrderIdRef").alias("order_id"), F.col("CarrierConsignmentNumber").alias("consignment")).distinct()
    events = tracking_events(spark, tables_dir, zone).filter("consignmentNumber is not null and occurred is not null")
    tracked = events.groupBy(F.col("consignmentNumber").alias("consignment")).agg(F.min(F.when(F.col("status") == "delivered", F.col("occurred"))).alias("delivered_at"), F.lit(True).alias("tracked"))
    sums = parcels.join(tracked, "consignment", "left").groupBy("order_id").agg(
        F.count("*").alias("parcels"), F.count("delivered_at").alias("delivered_parcels"), F.max("delivered_at").alias("last"), F.count("tracked").alias("tracked")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    rows = orders.join(sums, "order_id", "left").select("order_id", "checkout_time", "booked_at", count("parcels"), count("delivered_parcels"), count("tracked"), F.when(F.col("parcels") == F.col("delivered_parcels"), F.col("last")).alias("delivered_at"))
    stage = F.when(F.col("delivered_at").isNotNull(), "delivered").when(F.col("tracked") > 0, "tracked").when(F.col("booked_at").isNotNull() | (F.col("parcels") > 0), "booked").otherwise("ordered")
    hours = (F.unix_micros("delivered_at") - F.unix_micros("checkout_time")) / 3.6e9
    return rows.select("order_id", stage.alias("stage"), "checkout_time", "booked_at", "parcels", "delivered_parcels", "delivered_at", hours.alias("hours"))


def carrier_on_time_rate(spark: SparkSession, tables_dir: str, as_of: datetime | None = None, zone: str = "Europe/Paris") -> DataFrame:
    """Consignments delivered within the promised delay, per carrier, service and week of booking.

    A consignment that is undelivered and due before ``as_of``, by default the time of the latest parcel event, is
    late; one not yet due is open. Services that promise nothing are left out."""
    ensure_checkpoint_dir(spark)
    events = tracking_events(spark, tables_dir, zone).filter("consignmentNumber is not null and occurred is not null").select("consignmentNumber", "status", "occurred").checkpoint()
    if as_of is None:
        as_of = events.agg(F.max("occurred")).first()[0]
    promises = read_table(spark, tables_dir, "carrier_services", SERVICES_SCHEMA).filter("promised_hours is not null").distinct()
    rows = booked_consignments(spark, tables_dir).join(promises, ["carrier_name", "service"]).join(first_deliveries(events), "consignment", "left")
    due = F.unix_micros("booked_at") + F.col("promised_hours") * F.lit(3_600_000_000)
    on_time = F.coalesce(F.unix_micros("delivered_at") <= due, F.lit(False))
    late = ~on_time & (F.col("delivered_at").isNotNull() | F.coalesce(due < F.unix_micros(F.lit(as_of).cast("timestamp")), F.lit(False)))
    week = F.date_trunc("week", utc_date(F.col("booked_at"))).cast("date")
    g = rows.groupBy("carrier_name", "service", week.alias("week")).agg(F.count_if(on_time).alias("on_time"), F.count_if(late).alias("late"), F.count_if(~on_time & ~late).alias("open"))
    return g.withColumn("rate", F.when(F.col("on_time") + F.col("late") > 0, F.col("on_time") / (F.col("on_time") + F.col("late"))))
