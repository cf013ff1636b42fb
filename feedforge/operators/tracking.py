"""Parcel-tracking XML: bookings with their tracking histories.

A message holds one ``<booking>`` or a ``<bookings>`` list of them. One
``from_xml`` call with a schema covering both roots parses it; the root
name, read from the text, picks which part holds the records. Export
files are split into their ``<booking>`` records, each parsed on its own
so one bad record does not affect the others in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.xml import is_one_document, parse_xml, root_name
from .quality import REJECT, Field, table

_HISTORY = "struct<trackingStatus: string, trackingStatusOccurred: string, trackingFurtherDetails: string, trackingCode: string>"
_HISTORIES = f"struct<trackingHistory: array<{_HISTORY}>>"
_BOOKING = f"struct<bookingId: string, consignmentNumber: string, trackingHistories: {_HISTORIES}>"
BOOKING_SCHEMA = f"bookingId string, consignmentNumber string, trackingHistories {_HISTORIES}, _corrupt_record string"
MESSAGE_SCHEMA = (
    f"bookingId string, consignmentNumber string, trackingHistories {_HISTORIES}, "
    f"booking array<{_BOOKING}>, _corrupt_record string"
)

TRACKING = table(
    "tracking",
    Field("bookingId"),
    Field("consignmentNumber"),
    Field("trackingStatus"),
    Field("trackingStatusOccurred"),
    Field("trackingFurtherDetails"),
    Field("trackingCode"),
)
HISTORY_FIELDS = ["trackingStatus", "trackingStatusOccurred", "trackingFurtherDetails", "trackingCode"]


def _record(b: Column) -> Column:
    return F.struct(
        b["bookingId"].alias("bookingId"),
        b["consignmentNumber"].alias("consignmentNumber"),
        b["trackingHistories"].alias("trackingHistories"),
    )


def tracking_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse each message once; add ``_records`` (array of booking records,
    empty when the message has none) and ``reject_reason`` for messages
    without a usable booking."""
    v = F.col(value)
    staged = df.select("*", F.explode(F.array(parse_xml(v, MESSAGE_SCHEMA))).alias("_msg"))
    m = F.col("_msg")
    name = root_name(v)
    ok = m.isNotNull() & m["_corrupt_record"].isNull() & is_one_document(v)
    single = F.array(_record(m))
    listed = F.coalesce(F.transform(m["booking"], _record), F.array().cast(f"array<{_BOOKING}>"))
    records = F.when(ok & (name == "booking"), single).when(ok & (name == "bookings"), listed).otherwise(
        F.array().cast(f"array<{_BOOKING}>")
    )
    reason = (
        F.when(~ok & name.isin("booking", "bookings"), F.lit("payload is not well-formed XML"))
        .when(~name.isin("booking", "bookings"), F.lit("root is neither booking nor bookings"))
        .when(F.size(records) == 0, F.lit("bookings list holds no booking"))
    )
    out = staged.select(*df.columns, records.alias("_records"), reason.alias(REJECT))
    return out.select("*", F.explode(F.array(F.struct("_records", REJECT))).alias("_t")).select(
        *df.columns, F.col("_t")["_records"].alias("_records"), F.col("_t")[REJECT].alias(REJECT)
    )


def tracking_bookings(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per booking record with its 0-based position in the message."""
    keep = [c for c in df.columns]
    recs = tracking_records(df, value)
    return recs.select(*keep, F.posexplode("_records").alias("position", "_b")).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("_b")["bookingId"].alias("bookingId"),
        F.col("_b")["consignmentNumber"].alias("consignmentNumber"),
        F.col("_b")["trackingHistories"].isNotNull().alias("has_histories"),
        F.coalesce(F.size(F.col("_b")["trackingHistories"]["trackingHistory"]), F.lit(0)).cast("int").alias("history_count"),
        F.col("_b")["trackingHistories"].alias("_histories"),
    )


def tracking_headers(bookings: DataFrame) -> DataFrame:
    """Booking id and consignment number of every record (no dedup)."""
    return bookings.select("bookingId", "consignmentNumber")


def tracking_history(bookings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One tracking row per history entry of records that have a history
    wrapper; an empty wrapper gives no rows."""
    keep = keep or []
    has = bookings.filter("has_histories")
    return has.select(
        *keep,
        "bookingId",
        "consignmentNumber",
        F.explode(F.col("_histories")["trackingHistory"]).alias("_h"),
    ).select(*keep, "bookingId", "consignmentNumber", *[F.col("_h")[c].alias(c) for c in HISTORY_FIELDS])


def tracking_rejects(df: DataFrame, value: str = "value") -> DataFrame:
    """Messages without a record, plus one row per record that lacks its
    history wrapper, with the payload."""
    keep = ["msg_id", "publish_time", value]
    recs = tracking_records(df, value)
    no_record = recs.filter(F.col(REJECT).isNotNull()).select(*keep, REJECT)
    missing = (
        recs.filter(F.col(REJECT).isNull())
        .select(*keep, F.explode("_records").alias("_b"))
        .filter(F.col("_b")["trackingHistories"].isNull())
        .select(*keep, F.lit("booking has no trackingHistories element").alias(REJECT))
    )
    return no_record.unionByName(missing)


# record start tag up to its end tag, or up to the next record or the end
# of the text when the end tag is missing
_RECORD = "(?s)<booking(?=[\\s>/])(?:[^>]*/>|[^>]*>.*?(?:</booking\\s*>|(?=<booking[\\s>/])|(?=</bookings\\s*>)|\\z))"


# a character-data section, kept as it is, or a comment
_COMMENT = "(?s)(<!\\[CDATA\\[.*?\\]\\]>)|<!--.*?-->"


def file_records(files: DataFrame, content: str = "content") -> DataFrame:
    """Split export files into ``<booking>`` records and parse each one on
    its own. Adds ``record_no`` (0-based), ``record`` (its text) and
    ``_b`` (the parsed record, null when it does not parse). What a comment
    holds is no record."""
    keep = [c for c in files.columns if c != content]
    recs = files.select(*keep, F.posexplode(F.regexp_extract_all(F.regexp_replace(content, _COMMENT, "$1"), F.lit(_RECORD), 0)).alias("record_no", "record"))
    parsed = recs.select("*", F.explode(F.array(parse_xml(F.col("record"), BOOKING_SCHEMA))).alias("_p"))
    p = F.col("_p")
    good = p.isNotNull() & p["_corrupt_record"].isNull()
    return parsed.select(*keep, "record_no", "record", F.when(good, _record(p)).alias("_b"))


def file_bookings(files: DataFrame, content: str = "content") -> DataFrame:
    """Parsed records of export files, shaped like ``tracking_bookings``."""
    return record_bookings(file_records(files, content))


def record_bookings(records: DataFrame) -> DataFrame:
    """The records of :func:`file_records` that parse, shaped like ``tracking_bookings``."""
    recs = records.filter(F.col("_b").isNotNull())
    keep = [c for c in recs.columns if c not in ("record", "_b")]
    return recs.select(
        *keep,
        F.col("_b")["bookingId"].alias("bookingId"),
        F.col("_b")["consignmentNumber"].alias("consignmentNumber"),
        F.col("_b")["trackingHistories"].isNotNull().alias("has_histories"),
        F.coalesce(F.size(F.col("_b")["trackingHistories"]["trackingHistory"]), F.lit(0)).cast("int").alias("history_count"),
        F.col("_b")["trackingHistories"].alias("_histories"),
    )


def file_rejects(files: DataFrame, content: str = "content") -> DataFrame:
    """Records of export files that do not parse or lack a history wrapper."""
    return record_rejects(file_records(files, content))


def record_rejects(recs: DataFrame) -> DataFrame:
    """Those of :func:`file_records` that do not parse or lack a history wrapper."""
    keep = [c for c in recs.columns if c not in ("record", "_b")]
    reason = F.when(F.col("_b").isNull(), F.lit("record is not well-formed XML")).when(
        F.col("_b")["trackingHistories"].isNull(), F.lit("booking has no trackingHistories element")
    )
    return recs.select(*keep, F.col("record").alias("value"), reason.alias(REJECT)).filter(F.col(REJECT).isNotNull())


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def booking_text(b: Column) -> Column:
    """``Booking(bookingId=…, consignmentNumber=…, trackingHistories=[…])``
    with absent values as ``null``."""
    hist = b["trackingHistories"]["trackingHistory"]
    entries = F.transform(
        F.coalesce(hist, F.array().cast(f"array<{_HISTORY}>")),
        lambda h: F.concat(
            F.lit("TrackingHistory(trackingStatus="), _text(h["trackingStatus"]),
            F.lit(", trackingStatusOccurred="), _text(h["trackingStatusOccurred"]),
            F.lit(", trackingFurtherDetails="), _text(h["trackingFurtherDetails"]),
            F.lit(", trackingCode="), _text(h["trackingCode"]),
            F.lit(")"),
        ),
    )
    histories = F.when(b["trackingHistories"].isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))
    )
    return F.concat(
        F.lit("Booking(bookingId="), _text(b["bookingId"]),
        F.lit(", consignmentNumber="), _text(b["consignmentNumber"]),
        F.lit(", trackingHistories="), histories,
        F.lit(")"),
    )


def _escape(c: Column) -> Column:
    e = F.replace(c, F.lit("&"), F.lit("&amp;"))
    e = F.replace(e, F.lit("<"), F.lit("&lt;"))
    e = F.replace(e, F.lit(">"), F.lit("&gt;"))
    return F.replace(e, F.lit("\r"), F.lit("&#13;"))


def _element(name: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit(f"<{name}>"), _escape(c), F.lit(f"</{name}>"))).otherwise(F.lit(""))


def booking_xml(b: Column) -> Column:
    """A standalone ``<booking>`` document that parses back to the same
    values: absent elements omitted, empty wrappers kept, text escaped."""
    hist = b["trackingHistories"]["trackingHistory"]
    entries = F.transform(
        F.coalesce(hist, F.array().cast(f"array<{_HISTORY}>")),
        lambda h: F.concat(F.lit("<trackingHistory>"), *[_element(c, h[c]) for c in HISTORY_FIELDS], F.lit("</trackingHistory>")),
    )
    histories = F.when(b["trackingHistories"].isNull(), F.lit("")).otherwise(
        F.concat(F.lit("<trackingHistories>"), F.array_join(entries, ""), F.lit("</trackingHistories>"))
    )
    return F.concat(
        F.lit("<booking>"),
        _element("bookingId", b["bookingId"]),
        _element("consignmentNumber", b["consignmentNumber"]),
        histories,
        F.lit("</booking>"),
    )
