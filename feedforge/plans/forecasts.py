"""Forecasts learned from past parcel histories."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ensure_checkpoint_dir
from .parcels import FINAL_STATUSES, tracking_events

HOUR = 3.6e9


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / HOUR


def parcels_under_way(events: DataFrame, moments: list[Column]) -> DataFrame:
    """The parcels under way at each of ``moments``, as they stood then: ``(consignment, moment, status, occurred)``, with
    their first delivery at any time as ``delivered_at`` and their first final event as ``ended_at``.

    A parcel is under way once it has an event, until it is delivered or returned. All moments come
    from one aggregation over the events."""
    event = F.struct("occurred", "trackingCode", "status")
    final = F.col("status").isin(*FINAL_STATUSES)
    latest = [F.max(F.when(F.col("occurred") <= m, event)).alias(f"_{i}") for i, m in enumerate(moments)]
    parcels = events.groupBy(F.col("consignmentNumber").alias("consignment")).agg(
        F.min(F.when(F.col("status") == "delivered", F.col("occurred"))).alias("delivered_at"), F.min(F.when(final, F.col("occurred"))).alias("ended_at"), *latest
    )
    stands = F.explode(F.array(*[F.struct(F.lit(i).alias("moment"), m.alias("at"), F.col(f"_{i}").alias("last")) for i, m in enumerate(moments)]))
    rows = parcels.select("consignment", "delivered_at", "ended_at", stands.alias("s")).filter("s.last is not null and (ended_at is null or ended_at > s.at)")
    return rows.select("consignment", "s.moment", "s.at", "s.last.status", "s.last.occurred", "delivered_at", "ended_at")


def median_hours(cases: DataFrame, by: list[str]) -> DataFrame:
    """The median of the time to delivery in each group of ``cases(hours, delivered)``, as ``median``.

    Cases that were still open after ``hours`` count until then: the share yet to be delivered falls, hour by
    hour, by the deliveries among those still at risk (Kaplan-Meier). Where it never reaches a half, the
    latest delivery stands in; a group without deliveries is left out."""
    hourly = cases.withColumn("hour", F.floor("hours")).groupBy(*by, "hour").agg(F.count("*").alias("n"), F.count_if("delivered").alias("d"), F.avg(F.when(F.col("delivered"), F.col("hours"))).alias("at"))
    order = Window.partitionBy(*by).orderBy("hour")
    at_risk = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    hourly = hourly.withColumn("stay", F.when(F.col("d") < at_risk, F.log1p(-F.col("d") / at_risk)).otherwise(float("-inf")))
    left = hourly.withColumn("left", F.sum("stay").over(order)).filter(F.col("d") > 0)
    return left.groupBy(*by).agg(F.coalesce(F.min(F.when(F.col("left") <= F.log(F.lit(0.5)), F.col("at"))), F.max("at")).alias("median"))


def delivery_forecast(events: DataFrame, as_of: datetime, days: int = 14) -> DataFrame:
    """Hours from ``as_of`` until each parcel then under way will be delivered.

    The same view of the parcels on each of the ``days`` before, at the same time of day, gives the cases to learn from.
    A forecast is the median of cases with the same status for about as long; for a status never seen then, of all
    cases. It uses no event after ``as_of``; those only give ``actual_hours``. Without any past delivery it is 0."""
    ensure_checkpoint_dir(events.sparkSession)
    now = F.lit(as_of).cast("timestamp")
    moments = [now - F.expr(f"interval {24 * i} hours") for i in range(days + 1)]
    rows = parcels_under_way(events, moments).withColumn("age", F.floor(F.log2(_hours(F.col("at"), F.col("occurred")) / 6 + 1))).checkpoint()
    end = F.least(now, F.coalesce("ended_at", now))
    delivered = F.coalesce((F.col("delivered_at") <= now) & (F.col("delivered_at") == F.col("ended_at")), F.lit(False))
    cases = rows.filter("moment > 0").select("status", "age", _hours(end, F.col("at")).alias("hours"), delivered.alias("delivered"))
    alike = median_hours(cases, ["status", "age"]).select(F.col("status").alias("s"), F.col("age").alias("a"), "median")
    overall = median_hours(cases, []).select(F.max("median").alias("usual"))
    open_ = rows.filter("moment = 0").join(alike, F.col("status").eqNullSafe(F.col("s")) & (F.col("age") == F.col("a")), "left").crossJoin(F.broadcast(overall))  # one row
    return open_.select(
        "consignment", "status", "occurred", F.coalesce("median", "usual", F.lit(0.0)).alias("predicted_hours"), _hours(F.col("delivered_at"), now).alias("actual_hours")
    )


def parcel_delivery_forecast(spark: SparkSession, tables_dir: str, as_of: datetime | None = None, zone: str = "Europe/Paris") -> DataFrame:
    """Forecast and actual hours to delivery of the parcels under way at ``as_of``, by default
    seven days before the latest event."""
    events = tracking_events(spark, tables_dir, zone).filter("consignmentNumber is not null and occurred is not null")
    if as_of is None:
        latest = events.agg(F.max("occurred")).first()[0]
        as_of = (latest or datetime(1970, 1, 1)) - timedelta(days=7)
    return delivery_forecast(events, as_of)
