import json

from pyspark.sql import functions as F

from conftest import messages
from feedforge.operators import manifests as mf
from feedforge.operators import shipments as sh
from feedforge.operators.quality import REJECT

# Booking documents below are made up for the tests.

LABEL = '<Label type="customsDeclaration"><Label>QUJD</Label></Label>'
DETAILS = (
    "<DeliveriesDetails>"
    "<DeliveryDetails><LineNumber>1</LineNumber><PackageNumber>1</PackageNumber><EAN>0000000000017</EAN><ItemQuantity>2</ItemQuantity></DeliveryDetails>"
    "<DeliveryDetails><LineNumber>2</LineNumber><PackageNumber>1</PackageNumber><EAN>0000000000024</EAN><ItemQuantity>{q}</ItemQuantity></DeliveryDetails>"
    "</DeliveriesDetails>"
)


def doc(labels=f"<Labels>{LABEL}</Labels>", details=DETAILS.format(q="1"), booked=None, ts="2024-01-01T11:00:00.250+01:00",
        root="s:GetShipmentBookingResponse_6.0", ns='xmlns:s="urn:example:shipment"', response=True, customer="007"):
    shipment = f'<Shipment type="shipment"><ShipmentId>S1</ShipmentId><CarrierConsignmentNumber>C1</CarrierConsignmentNumber>{labels}</Shipment>'
    if booked is None:
        booked = f"<ShipmentsBooked><ShipmentBooked>{shipment}{details}</ShipmentBooked></ShipmentsBooked>"
    resp = (
        f"<Response><OrderId>O1</OrderId><CustomerId>{customer}</CustomerId><CarrierName>Acme</CarrierName>"
        f"<CarrierServiceName>Express</CarrierServiceName>{booked}</Response>"
        if response else ""
    )
    status = f"<ResponseStatus><StatusCode>OK</StatusCode><Timestamp>{ts}</Timestamp><RequestId>r1</RequestId></ResponseStatus>"
    return f'<?xml version="1.0"?>\n<{root} {ns}>\n  {status}\n  {resp}\n</{root}>'


def parse(spark, payloads):
    return sh.parse_bookings(messages(spark, payloads))


def test_sample_document(spark):
    d = parse(spark, [doc()])
    assert d.first().status == "booked"
    orders = sh.shipment_orders(d).collect()
    assert [tuple(r)[:6] for r in orders] == [("O1", "007", None, "Acme", "Express", "2024-01-01T10:00:00.250Z")]
    assert sh.shipment_shipments(d).count() == 1
    assert [tuple(r)[:2] for r in sh.shipment_labels(d).collect()] == [("S1", "customsDeclaration")]
    assert sh.shipment_details(d).filter(F.col(REJECT).isNull()).count() == 2


def test_rejections(spark):
    bad = [
        doc(ns='xmlns:s="urn:other"'),
        doc(root="s:GetShipmentBookingResponse_5.0"),
        doc(response=False),
        doc(ts="2024-01-01T11:00:00+01:00"),
        doc(ts="2024-02-30T11:00:00.100Z"),
        doc()[:-30],
        "O1|C1|SHIPPED|2024-01-01T11:00:00.250+01:00|Left depot|E7",
        "<html><body>502</body></html>",
        doc(labels=""),
    ]
    d = parse(spark, bad).collect()
    assert [r.status for r in d] == ["rejected"] * len(bad)
    assert all(r.reject_reason for r in d)


def test_default_namespace_and_other_prefix(spark):
    a = doc(root="GetShipmentBookingResponse_6.0", ns='xmlns="urn:example:shipment"')
    b = doc(root="ns0:GetShipmentBookingResponse_6.0", ns='xmlns:ns0="urn:example:shipment"')
    assert [r.status for r in parse(spark, [a, b]).collect()] == ["booked", "booked"]


def test_wrappers(spark):
    empty_labels = parse(spark, [doc(labels="<Labels/>")])
    assert empty_labels.first().status == "booked"
    assert sh.shipment_labels(empty_labels).count() == 0 and sh.shipment_details(empty_labels).count() == 2
    empty_booked = parse(spark, [doc(booked="<ShipmentsBooked/>")])
    assert empty_booked.first().status == "booked"
    assert sh.shipment_orders(empty_booked).count() == 1 and sh.shipment_shipments(empty_booked).count() == 0
    no_details = parse(spark, [doc(details="")])
    assert no_details.first().status == "rejected"


def test_bad_quantity_refuses_one_line(spark):
    d = parse(spark, [doc(details=DETAILS.format(q="x"))])
    rows = sh.shipment_details(d).collect()
    assert sorted(r[REJECT] is None for r in rows) == [False, True]
    counts = sh.booking_row_counts(d).first()
    assert (counts.order_rows, counts.shipment_rows, counts.label_rows, counts.detail_rows, counts.refused_rows) == (1, 1, 1, 1, 1)
    assert sh.shipment_rejects(d).filter(F.col("target") == "details").count() == 1


def test_refused_order_keeps_children(spark):
    d = parse(spark, [doc(customer="")]).withColumn("_x", F.lit(1))
    assert sh.shipment_orders(d).first()[REJECT] is None  # '' is a value, not null
    d2 = parse(spark, [doc().replace("<CustomerId>007</CustomerId>", "")])
    assert sh.shipment_orders(d2).first()[REJECT] is not None
    assert sh.shipment_shipments(d2).filter(F.col(REJECT).isNull()).count() == 1


def test_json_message(spark):
    d = parse(spark, [doc(details=DETAILS.format(q=" 2"))])
    msg = sh.shipment_json(d, F.lit("T")).first().value
    body = json.loads(msg)
    assert list(body) == ["orderId", "customerId", "timestamp", "sortingFilter", "carrierName", "carrierServiceName", "shipmentsBooked"]
    assert body["sortingFilter"] is None and body["timestamp"] == "T"
    sb = body["shipmentsBooked"][0]
    assert sb["data"] == {"type": "shipment", "shipmentId": "S1", "carrierConsignmentNumber": "C1", "labels": [{"type": "customsDeclaration", "value": "QUJD"}]}
    assert sb["deliveriesDetails"][1] == {"lineNumber": 2, "packageNumber": 1, "ean": "0000000000024", "itemQuantity": 2}


def test_manifest_lines(spark):
    lines = [
        "O1|C1|SHIPPED|2024-01-01T11:00:00.250+01:00|Left depot|E7",
        "O1|C1|SHIPPED|2024-01-01T11:00:00+01:00|Left depot|E7",
        "O1|C1|SHIPPED|2024-01-01T11:00:00.250Z|Left depot",
        "O1|C1|SHIPPED|2024-01-01T11:00:00.250Z|Left depot|E7|x",
        "<O1|C1|SHIPPED|2024-01-01T11:00:00.250Z|Left depot|E7",
        "O1||Ärger|2024-01-01T11:00:00.250Z|Say \"hi\"|E7||",
    ]
    ev = mf.manifest_events(messages(spark, lines)).orderBy("msg_id").collect()
    assert [r.msg_id for r in ev] == [1, 6]
    assert ev[0].date == "2024-01-01T10:00:00.250Z" and ev[0].event_type == "shipped" and ev[0].event_code == "E7"
    assert ev[1].consignment == "" and ev[1].event_type == "ärger"
    rows = mf.manifest_rows(mf.manifest_events(messages(spark, lines[:1]))).first()
    assert tuple(rows) == ("O1", "C1", "Left depot", "shipped", "E7", "2024-01-01T10:00:00.250Z")
    js = json.loads(mf.manifest_json(mf.manifest_events(messages(spark, lines[5:]))).first().value)
    assert list(js) == ["orderId", "carrierConsignmentNumber", "date", "eventType", "eventLabel", "eventCode"]
    assert js["eventLabel"] == 'Say "hi"'


def test_real_feed_status_counts_are_consistent(spark, sf001):
    from feedforge.plans.bookings import parsed_bookings

    d = parsed_bookings(spark, sf001)
    counts = sh.booking_row_counts(d).filter(F.col("status") == "booked")
    tot = counts.agg(F.sum("order_rows"), F.sum("shipment_rows"), F.sum("label_rows"), F.sum("detail_rows"), F.sum("refused_rows")).first()
    written = [fn(d).filter(F.col(REJECT).isNull()).count() for fn in (sh.shipment_orders, sh.shipment_shipments, sh.shipment_labels, sh.shipment_details)]
    assert list(tot)[:4] == written
    refused = sh.shipment_rejects(d).filter(F.col("target").isNotNull()).count()
    assert tot[4] == refused


def test_orphans_and_rejects_from_one_parse(spark):
    missing_customer = doc().replace("<CustomerId>007</CustomerId>", "").replace("<OrderId>O1</OrderId>", "<OrderId>O2</OrderId>")
    missing_ship_id = doc().replace("<ShipmentId>S1</ShipmentId>", "")
    d = parse(spark, [missing_customer, missing_ship_id, "not xml"])
    facts = sh.booking_facts(d)
    assert facts.filter(F.col("kind") == "message").count() == 1
    rej = sorted((r.msg_id, r.target or "") for r in sh.shipment_rejects(d).collect())
    assert rej == [(1, "orders"), (2, "details"), (2, "details"), (2, "labels"), (2, "shipments"), (3, "")]
    written = facts.filter((F.col("kind") != "message") & F.col("reason").isNull())
    orphans = [tuple(r) for r in sh.booking_orphans(written).collect()]
    assert orphans == [("shipments", "O2", 1)]
