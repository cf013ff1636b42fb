"""Carrier manifest lines carried on the booking stream (off by default).

A manifest line is ``orderId|consignment|EVENT_TYPE|date|label|code``.
Lines that start with ``<``, that do not split into exactly six fields,
or whose date does not read with milliseconds are ignored silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_keep_leading
from ..functions.times import millis_instant, render_millis
from .quality import Field, table

MANIFESTS = table(
    "manifests",
    Field("ORDER_ID", required=True),
    Field("CARRIER_CONSIGNMENT_NUMBER", required=True),
    Field("EVENT_LABEL", required=True),
    Field("EVENT_TYPE", required=True),
    Field("EVENT_CODE", required=True),
    Field("DATE", required=True),
)


def manifest_flags(df: DataFrame, zone: str = "UTC", value: str = "value") -> DataFrame:
    """Add ``is_manifest`` and the six parsed fields (null when not a
    manifest line)."""
    v = F.col(value)
    fields = split_keep_leading(v, "|")
    staged = df.select("*", F.explode(F.array(fields)).alias("_mf"))
    f = F.col("_mf")
    instant = millis_instant(F.get(f, 3))
    ok = ~v.startswith("<") & (F.size(f) == 6) & instant.isNotNull()
    out = staged.select(
        *df.columns,
        F.coalesce(ok, F.lit(False)).alias("is_manifest"),
        F.when(ok, F.get(f, 0)).alias("order_id"),
        F.when(ok, F.get(f, 1)).alias("consignment"),
        F.when(ok, F.lower(F.get(f, 2))).alias("event_type"),
        F.when(ok, render_millis(instant, zone)).alias("date"),
        F.when(ok, F.get(f, 4)).alias("event_label"),
        F.when(ok, F.get(f, 5)).alias("event_code"),
    )
    return out


def manifest_events(df: DataFrame, zone: str = "UTC", value: str = "value") -> DataFrame:
    """Accepted manifest lines with their six fields."""
    keep = [c for c in df.columns if c != value]
    return manifest_flags(df, zone, value).filter("is_manifest").select(
        *keep, "order_id", "consignment", "event_type", "date", "event_label", "event_code"
    )


def manifest_rows(events: DataFrame) -> DataFrame:
    """Manifests table in its declared column order; the code column holds
    the code field."""
    return events.select(
        F.col("order_id").alias("ORDER_ID"),
        F.col("consignment").alias("CARRIER_CONSIGNMENT_NUMBER"),
        F.col("event_label").alias("EVENT_LABEL"),
        F.col("event_type").alias("EVENT_TYPE"),
        F.col("event_code").alias("EVENT_CODE"),
        F.col("date").alias("DATE"),
    )


def manifest_json(events: DataFrame) -> DataFrame:
    """One flat JSON message per manifest line, keys in a fixed order."""
    body = F.struct(
        F.col("order_id").alias("orderId"),
        F.col("consignment").alias("carrierConsignmentNumber"),
        F.col("date").alias("date"),
        F.col("event_type").alias("eventType"),
        F.col("event_label").alias("eventLabel"),
        F.col("event_code").alias("eventCode"),
    )
    return events.select("msg_id", "publish_time", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
