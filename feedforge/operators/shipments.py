"""Carrier booking responses: nested XML to four related tables.

``parse_bookings`` parses each message once with an explicit schema and
decides its status: a message is *booked* when its root is the expected
response element in the expected namespace, it has a ``Response``, its
status timestamp reads with milliseconds, and every list wrapper is
present (a missing wrapper anywhere removes the whole document; an
empty one just yields no child rows). The four table operators then
flatten the parsed document with ``explode``; parent keys are copied
from the enclosing element, so no join is needed. REQUIRED columns are
checked per row: a refused row never removes its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import int32_or_null
from ..functions.times import millis_instant, render_millis
from ..functions.xml import is_one_document, parse_xml, root_in_namespace, root_name
from .pixel import pin
from .quality import REJECT, Field, first_reason, table

ROOT = "GetShipmentBookingResponse_6.0"
NAMESPACE = "urn:example:shipment"

_LABEL = "struct<_type: string, Label: string>"
_DETAIL = "struct<LineNumber: string, PackageNumber: string, EAN: string, ItemQuantity: string>"
_SHIPMENT = (
    "struct<_type: string, ShipmentId: string, CarrierConsignmentNumber: string, "
    f"Labels: struct<Label: array<{_LABEL}>>>"
)
_BOOKED = f"struct<Shipment: {_SHIPMENT}, DeliveriesDetails: struct<DeliveryDetails: array<{_DETAIL}>>>"
DOCUMENT_SCHEMA = (
    "ResponseStatus struct<StatusCode: string, Timestamp: string, RequestId: string>, "
    "Response struct<OrderId: string, CustomerId: string, SortingFilter: string, "
    "CarrierName: string, CarrierServiceName: string, "
    f"ShipmentsBooked: struct<ShipmentBooked: array<{_BOOKED}>>>, "
    "_corrupt_record string"
)

ORDERS = table(
    "orders",
    Field("OrderId", required=True),
    Field("CustomerId", required=True),
    Field("SortingFilter"),
    Field("CarrierName", required=True),
    Field("CarrierServiceName", required=True),
    Field("Date", required=True),
)
SHIPMENTS = table(
    "shipments",
    Field("OrderIdRef", required=True),
    Field("ShipmentId", required=True),
    Field("Type", required=True),
    Field("CarrierConsignmentNumber", required=True),
)
LABELS = table("labels", Field("ShipmentIdRef", required=True), Field("Type", required=True))
DETAILS = table(
    "details",
    Field("ShipmentIdRef", required=True),
    Field("LineNumber", "bigint", required=True),
    Field("PackageNumber", "bigint", required=True),
    Field("EAN", required=True),
    Field("Quantity", "bigint", required=True),
)
BOOKING_TABLES = {t.name: t for t in (ORDERS, SHIPMENTS, LABELS, DETAILS)}


def _booked_list(doc: Column) -> Column:
    return F.coalesce(doc["Response"]["ShipmentsBooked"]["ShipmentBooked"], F.array().cast(f"array<{_BOOKED}>"))


def _labels(sb: Column) -> Column:
    return F.coalesce(sb["Shipment"]["Labels"]["Label"], F.array().cast(f"array<{_LABEL}>"))


def _details(sb: Column) -> Column:
    return F.coalesce(sb["DeliveriesDetails"]["DeliveryDetails"], F.array().cast(f"array<{_DETAIL}>"))


def parse_bookings(df: DataFrame, namespace: str = NAMESPACE, zone: str = "UTC", value: str = "value") -> DataFrame:
    """Parse booking messages once. Adds ``_doc`` (the parsed document),
    ``accepted``, ``order_id``, ``status_code``, ``status_timestamp``,
    ``date``, ``complete``, ``status`` ('booked' or 'rejected') and
    ``reject_reason``."""
    v = F.col(value)
    parsed = df.select("*", F.explode(F.array(parse_xml(v, DOCUMENT_SCHEMA))).alias("_doc"))
    doc = F.col("_doc")
    well_formed = doc.isNotNull() & doc["_corrupt_record"].isNull() & is_one_document(v)
    right_root = (root_name(v) == ROOT) & root_in_namespace(v, namespace)
    accepted = well_formed & right_root & doc["Response"].isNotNull()
    ts_text = doc["ResponseStatus"]["Timestamp"]
    instant = millis_instant(ts_text)
    complete = doc["Response"]["ShipmentsBooked"].isNotNull() & F.forall(
        _booked_list(doc),
        lambda sb: sb["Shipment"].isNotNull()
        & sb["Shipment"]["Labels"].isNotNull()
        & sb["DeliveriesDetails"].isNotNull(),
    )
    reason = first_reason(
        (~right_root, f"root is not {ROOT} in namespace {namespace}"),
        (~well_formed, "payload is not well-formed XML"),
        (doc["Response"].isNull(), "document has no Response"),
        (instant.isNull(), "status timestamp missing or not yyyy-MM-ddTHH:mm:ss.SSS with a zone"),
        (~complete, "a list wrapper is missing, so the whole document is dropped"),
    )
    out = parsed.select(
        "*",
        accepted.alias("accepted"),
        F.when(accepted, doc["Response"]["OrderId"]).alias("order_id"),
        F.when(accepted, doc["ResponseStatus"]["StatusCode"]).alias("status_code"),
        F.when(accepted, ts_text).alias("status_timestamp"),
        F.when(accepted, render_millis(instant, zone)).alias("date"),
        F.when(accepted & instant.isNotNull(), complete).alias("complete"),
        reason.alias(REJECT),
    ).withColumn("status", F.when(F.col(REJECT).isNull(), F.lit("booked")).otherwise(F.lit("rejected")))
    return pin(out, ["accepted", "order_id", "status_code", "status_timestamp", "date", "complete", REJECT, "status"])


def shipment_orders(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Orders rows of booked documents, with ``reject_reason`` for a null
    REQUIRED column (the caller splits them)."""
    keep = keep or []
    r = F.col("_doc")["Response"]
    rows = docs.filter(F.col("status") == "booked").select(
        *keep,
        r["OrderId"].alias("OrderId"),
        r["CustomerId"].alias("CustomerId"),
        r["SortingFilter"].alias("SortingFilter"),
        r["CarrierName"].alias("CarrierName"),
        r["CarrierServiceName"].alias("CarrierServiceName"),
        F.col("date").alias("Date"),
    )
    return rows.withColumn(REJECT, ORDERS.refusal())


def _booked_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    return docs.filter(F.col("status") == "booked").select(
        *keep,
        F.col("_doc")["Response"]["OrderId"].alias("_order_id"),
        F.col("_doc")["Response"]["CarrierName"].alias("_carrier"),
        F.posexplode(_booked_list(F.col("_doc"))).alias("_sb_pos", "_sb"),
    )


def shipment_shipments(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per booked shipment; ``OrderIdRef`` is copied from the
    document even when its order row is refused."""
    keep = keep or []
    sb = _booked_rows(docs, keep)
    s = F.col("_sb")["Shipment"]
    rows = sb.select(
        *keep,
        F.col("_order_id").alias("OrderIdRef"),
        s["ShipmentId"].alias("ShipmentId"),
        s["_type"].alias("Type"),
        s["CarrierConsignmentNumber"].alias("CarrierConsignmentNumber"),
        F.col("_carrier").alias("_carrier"),
    )
    return rows.withColumn(REJECT, SHIPMENTS.refusal())


def shipment_labels(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per outer label of each booked shipment (body not stored)."""
    keep = keep or []
    sb = _booked_rows(docs, keep)
    rows = sb.select(
        *keep,
        F.col("_sb")["Shipment"]["ShipmentId"].alias("ShipmentIdRef"),
        F.explode(_labels(F.col("_sb"))).alias("_label"),
    ).select(*keep, "ShipmentIdRef", F.col("_label")["_type"].alias("Type"))
    return rows.withColumn(REJECT, LABELS.refusal())


def shipment_details(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per delivery line; integers are strict 32-bit texts with
    surrounding white space ignored, anything else is null (refused)."""
    keep = keep or []
    sb = _booked_rows(docs, keep)
    rows = sb.select(
        *keep,
        F.col("_sb")["Shipment"]["ShipmentId"].alias("ShipmentIdRef"),
        F.explode(_details(F.col("_sb"))).alias("_d"),
    ).select(
        *keep,
        "ShipmentIdRef",
        int32_or_null(F.col("_d")["LineNumber"], trim=True).alias("LineNumber"),
        int32_or_null(F.col("_d")["PackageNumber"], trim=True).alias("PackageNumber"),
        F.col("_d")["EAN"].alias("EAN"),
        int32_or_null(F.col("_d")["ItemQuantity"], trim=True).alias("Quantity"),
    )
    return rows.withColumn(REJECT, DETAILS.refusal())


def booking_row_counts(docs: DataFrame) -> DataFrame:
    """Per message: rows written to each table and rows refused, computed
    on the parsed arrays without exploding them."""
    doc = F.col("_doc")
    r = doc["Response"]
    booked = F.col("status") == "booked"
    order_ok = F.coalesce(*[F.when(c.isNull(), F.lit(0)) for c in (r["OrderId"], r["CustomerId"], r["CarrierName"], r["CarrierServiceName"], F.col("date"))], F.lit(1))
    sbs = _booked_list(doc)

    def ship_ok(sb: Column) -> Column:
        s = sb["Shipment"]
        return r["OrderId"].isNotNull() & s["ShipmentId"].isNotNull() & s["_type"].isNotNull() & s["CarrierConsignmentNumber"].isNotNull()

    def label_ok(sb: Column, lab: Column) -> Column:
        return sb["Shipment"]["ShipmentId"].isNotNull() & lab["_type"].isNotNull()

    def detail_ok(sb: Column, d: Column) -> Column:
        return (
            sb["Shipment"]["ShipmentId"].isNotNull()
            & int32_or_null(d["LineNumber"], trim=True).isNotNull()
            & int32_or_null(d["PackageNumber"], trim=True).isNotNull()
            & d["EAN"].isNotNull()
            & int32_or_null(d["ItemQuantity"], trim=True).isNotNull()
        )

    def total(f) -> Column:
        return F.aggregate(sbs, F.lit(0).cast("bigint"), lambda acc, sb: acc + f(sb))

    shipments = F.size(sbs).cast("bigint")
    ship_rows = F.size(F.filter(sbs, ship_ok)).cast("bigint")
    labels = total(lambda sb: F.size(_labels(sb)).cast("bigint"))
    label_rows = total(lambda sb: F.size(F.filter(_labels(sb), lambda lab: label_ok(sb, lab))).cast("bigint"))
    details = total(lambda sb: F.size(_details(sb)).cast("bigint"))
    detail_rows = total(lambda sb: F.size(F.filter(_details(sb), lambda d: detail_ok(sb, d))).cast("bigint"))
    units = total(
        lambda sb: F.aggregate(
            F.filter(_details(sb), lambda d: detail_ok(sb, d)),
            F.lit(0).cast("bigint"),
            lambda acc, d: acc + int32_or_null(d["ItemQuantity"], trim=True),
        )
    )
    zero = F.lit(0).cast("bigint")
    order_rows = order_ok.cast("bigint")
    refused = (1 - order_rows) + (shipments - ship_rows) + (labels - label_rows) + (details - detail_rows)
    return docs.select(
        "*",
        F.when(booked, order_rows).otherwise(zero).alias("order_rows"),
        F.when(booked, ship_rows).otherwise(zero).alias("shipment_rows"),
        F.when(booked, label_rows).otherwise(zero).alias("label_rows"),
        F.when(booked, detail_rows).otherwise(zero).alias("detail_rows"),
        F.when(booked, refused).otherwise(zero).alias("refused_rows"),
        F.when(booked, units).otherwise(zero).alias("units"),
    )


def shipment_json(docs: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """One compact JSON message per booked document, keys in a fixed order,
    absent texts as JSON null and empty wrappers as ``[]``. ``timestamp``
    defaults to the processing time."""
    ts = timestamp if timestamp is not None else render_millis(F.current_timestamp())
    doc = F.col("_doc")
    r = doc["Response"]

    def label(lab: Column) -> Column:
        return F.struct(lab["_type"].alias("type"), lab["Label"].alias("value"))

    def detail(d: Column) -> Column:
        return F.struct(
            int32_or_null(d["LineNumber"], trim=True).alias("lineNumber"),
            int32_or_null(d["PackageNumber"], trim=True).alias("packageNumber"),
            d["EAN"].alias("ean"),
            int32_or_null(d["ItemQuantity"], trim=True).alias("itemQuantity"),
        )

    def booked(sb: Column) -> Column:
        s = sb["Shipment"]
        return F.struct(
            F.struct(
                s["_type"].alias("type"),
                s["ShipmentId"].alias("shipmentId"),
                s["CarrierConsignmentNumber"].alias("carrierConsignmentNumber"),
                F.transform(_labels(sb), label).alias("labels"),
            ).alias("data"),
            F.transform(_details(sb), detail).alias("deliveriesDetails"),
        )

    body = F.struct(
        r["OrderId"].alias("orderId"),
        r["CustomerId"].alias("customerId"),
        ts.alias("timestamp"),
        r["SortingFilter"].alias("sortingFilter"),
        r["CarrierName"].alias("carrierName"),
        r["CarrierServiceName"].alias("carrierServiceName"),
        F.transform(_booked_list(doc), booked).alias("shipmentsBooked"),
    )
    return docs.filter(F.col("status") == "booked").select(
        "msg_id", "publish_time", F.to_json(body, {"ignoreNullFields": "false"}).alias("value")
    )


def shipment_rejects(docs: DataFrame, value: str = "value") -> DataFrame:
    """Rejected messages (``target`` null) plus every refused table row
    (``target`` names its table), each with the raw payload, from one
    pass over the parse."""
    facts = booking_facts(docs.withColumnRenamed(value, "value") if value != "value" else docs)
    target = F.when(F.col("kind") == "order", "orders").when(F.col("kind") == "shipment", "shipments").when(
        F.col("kind") == "label", "labels"
    ).when(F.col("kind") == "detail", "details")
    return facts.filter(F.col("reason").isNotNull()).select(
        "msg_id", "publish_time", "value", target.alias("target"), F.col("reason").alias(REJECT)
    )


FACT_FIELDS = [
    ("kind", "string"), ("reason", "string"), ("order_ref", "string"), ("shipment_ref", "string"),
    ("type", "string"), ("consignment", "string"), ("ean", "string"),
    ("line", "bigint"), ("package", "bigint"), ("quantity", "bigint"),
]


def _fact(kind: str, reason: Column, **values: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        reason.cast("string").alias("reason"),
        *[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in FACT_FIELDS[2:]],
    )


def _first_null(table_name: str, cols: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(c.isNull(), F.lit(f"{table_name}: REQUIRED column {n} is null")) for n, c in cols])


def booking_facts(docs: DataFrame) -> DataFrame:
    """Every row the four tables would get from each booked document, and
    one row per rejected message, from a single pass over the parse.

    ``kind`` is 'order', 'shipment', 'label', 'detail' or 'message';
    ``reason`` is set for refused rows and rejected messages; ``idx`` is
    the row's place in its message. Document-level values (carrier,
    service, date and whether the order row is written) are copied onto
    every row, so analytics need no join back to the document."""
    doc = F.col("_doc")
    r = doc["Response"]
    sbs = _booked_list(doc)
    order = _fact(
        "order",
        _first_null("orders", [("OrderId", r["OrderId"]), ("CustomerId", r["CustomerId"]), ("CarrierName", r["CarrierName"]),
                               ("CarrierServiceName", r["CarrierServiceName"]), ("Date", F.col("date"))]),
        order_ref=r["OrderId"],
    )

    def ship(sb: Column) -> Column:
        s = sb["Shipment"]
        return _fact(
            "shipment",
            _first_null("shipments", [("OrderIdRef", r["OrderId"]), ("ShipmentId", s["ShipmentId"]), ("Type", s["_type"]),
                                      ("CarrierConsignmentNumber", s["CarrierConsignmentNumber"])]),
            order_ref=r["OrderId"], shipment_ref=s["ShipmentId"], type=s["_type"], consignment=s["CarrierConsignmentNumber"],
        )

    def label(sb: Column, lab: Column) -> Column:
        sid = sb["Shipment"]["ShipmentId"]
        return _fact("label", _first_null("labels", [("ShipmentIdRef", sid), ("Type", lab["_type"])]), shipment_ref=sid, type=lab["_type"])

    def detail(sb: Column, d: Column) -> Column:
        sid = sb["Shipment"]["ShipmentId"]
        line, pkg, qty = (int32_or_null(d[c], trim=True) for c in ("LineNumber", "PackageNumber", "ItemQuantity"))
        return _fact(
            "detail",
            _first_null("details", [("ShipmentIdRef", sid), ("LineNumber", line), ("PackageNumber", pkg), ("EAN", d["EAN"]), ("Quantity", qty)]),
            shipment_ref=sid, ean=d["EAN"], line=line, package=pkg, quantity=qty,
        )

    booked = F.concat(
        F.array(order),
        F.transform(sbs, ship),
        F.flatten(F.transform(sbs, lambda sb: F.transform(_labels(sb), lambda lab: label(sb, lab)))),
        F.flatten(F.transform(sbs, lambda sb: F.transform(_details(sb), lambda d: detail(sb, d)))),
    )
    rejected = F.array(_fact("message", F.col(REJECT)))
    facts = F.when(F.col("status") == "booked", booked).otherwise(rejected)
    order_ok = (F.col("status") == "booked") & _first_null(
        "orders", [("OrderId", r["OrderId"]), ("CustomerId", r["CustomerId"]), ("CarrierName", r["CarrierName"]),
                   ("CarrierServiceName", r["CarrierServiceName"]), ("Date", F.col("date"))]
    ).isNull()
    keep = [c for c in ("msg_id", "publish_time", "value") if c in docs.columns]
    out = docs.select(
        *keep,
        r["OrderId"].alias("doc_order"),
        r["CarrierName"].alias("carrier"),
        r["CarrierServiceName"].alias("service"),
        F.col("date").alias("date"),
        order_ok.alias("order_ok"),
        F.posexplode(facts).alias("idx", "_f"),
    )
    doc_cols = ["doc_order", "carrier", "service", "date", "order_ok", "idx"]
    return out.select(*keep, *doc_cols, *[F.col("_f")[n].alias(n) for n, _ in FACT_FIELDS])


TABLE_OF_KIND = {"order": "orders", "shipment": "shipments", "label": "labels", "detail": "details"}


def booking_orphans(f: DataFrame) -> DataFrame:
    """Child rows of written ``booking_facts`` whose parent key no written
    parent row has, in one aggregation: each row names the key it provides
    (orders give order ids, shipments give shipment ids) and the key it
    needs, in separate key spaces."""
    kind = F.col("kind")
    links = F.when(kind == "order", F.array(F.struct(F.lit("order").alias("ns"), F.col("order_ref").alias("key"), F.lit("parent").alias("role")))).when(
        kind == "shipment",
        F.array(
            F.struct(F.lit("order").alias("ns"), F.col("order_ref").alias("key"), F.lit("shipments").alias("role")),
            F.struct(F.lit("shipment").alias("ns"), F.col("shipment_ref").alias("key"), F.lit("parent").alias("role")),
        ),
    ).otherwise(F.array(F.struct(F.lit("shipment").alias("ns"), F.col("shipment_ref").alias("key"), F.when(kind == "label", "labels").otherwise("details").alias("role"))))
    e = f.select(F.inline(links))
    g = e.groupBy("ns", "key").agg(
        F.max((F.col("role") == "parent").cast("int")).alias("_parent"),
        *[F.count(F.when(F.col("role") == t, 1)).alias(t) for t in ("shipments", "labels", "details")],
    ).filter(F.col("_parent") == 0)
    rows = g.select(
        "key",
        F.inline(F.array(*[F.struct(F.lit(t).alias("child_table"), F.col(t).alias("child_rows")) for t in ("shipments", "labels", "details")])),
    )
    return rows.filter(F.col("child_rows") > 0).select("child_table", F.col("key").alias("parent_key"), "child_rows")
