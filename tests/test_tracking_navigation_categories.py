import json

from pyspark.sql import functions as F

from conftest import messages
from feedforge.operators import tracking as tr

# Tracking documents, navigation events and feed lines below are made up for the tests.

B1 = (
    "<booking><bookingId>B1</bookingId><consignmentNumber>C1</consignmentNumber><trackingHistories>"
    "<trackingHistory><trackingStatus>Shipped</trackingStatus><trackingStatusOccurred>2024-01-02T08:00:00</trackingStatusOccurred><trackingCode>01</trackingCode></trackingHistory>"
    "<trackingHistory><trackingStatus>Delivered</trackingStatus><trackingFurtherDetails>Front &amp; desk</trackingFurtherDetails><trackingCode>09</trackingCode></trackingHistory>"
    "</trackingHistories></booking>"
)
B2 = "<booking><bookingId>B2</bookingId><consignmentNumber>C2</consignmentNumber><trackingHistories/></booking>"
B3 = "<booking><consignmentNumber>C3</consignmentNumber></booking>"


def test_tracking_messages(spark):
    payloads = [B1, f"<bookings>{B1}{B2}{B3}</bookings>", "<bookings/>", "<other/>", "Booking(bookingId=1)", B1[:-12]]
    df = messages(spark, payloads)
    b = tr.tracking_bookings(df).orderBy("msg_id", "position").collect()
    assert [(r.msg_id, r.position, r.bookingId, r.has_histories, r.history_count) for r in b] == [
        (1, 0, "B1", True, 2), (2, 0, "B1", True, 2), (2, 1, "B2", True, 0), (2, 2, None, False, 0)
    ]
    rows = tr.tracking_history(tr.tracking_bookings(df)).collect()
    assert len(rows) == 4 and {r.trackingFurtherDetails for r in rows} == {None, "Front & desk"}
    rej = tr.tracking_rejects(df).orderBy("msg_id").collect()
    assert [r.msg_id for r in rej] == [2, 3, 4, 5, 6]


def test_text_rendering(spark):
    df = messages(spark, [B1, B2, B3])
    recs = tr.tracking_records(df).select("msg_id", F.explode("_records").alias("b"))
    got = [r.t for r in recs.orderBy("msg_id").select(tr.booking_text(F.col("b")).alias("t")).collect()]
    assert got[0] == (
        "Booking(bookingId=B1, consignmentNumber=C1, trackingHistories=[TrackingHistory(trackingStatus=Shipped, "
        "trackingStatusOccurred=2024-01-02T08:00:00, trackingFurtherDetails=null, trackingCode=01), TrackingHistory(trackingStatus=Delivered, "
        "trackingStatusOccurred=null, trackingFurtherDetails=Front & desk, trackingCode=09)])"
    )
    assert got[1] == "Booking(bookingId=B2, consignmentNumber=C2, trackingHistories=[])"
    assert got[2] == "Booking(bookingId=null, consignmentNumber=C3, trackingHistories=null)"


def test_xml_round_trip(spark):
    tricky = "<booking><bookingId> B&lt;9&gt; </bookingId><consignmentNumber></consignmentNumber><trackingHistories><trackingHistory><trackingStatus>a &amp; b\r\nc</trackingStatus></trackingHistory></trackingHistories></booking>"
    files = spark.createDataFrame([("f1", f"<?xml version='1.0'?><bookings>{B1}{B2}{B3}{tricky}<booking><bookingId>x</bookingId></bookings>")], "path string, content string")
    recs = tr.file_records(files)
    assert recs.filter(F.col("_b").isNull()).count() == 1
    good = recs.filter(F.col("_b").isNotNull())
    xml = good.select("record_no", tr.booking_xml(F.col("_b")).alias("value"))
    back = tr.tracking_bookings(xml.withColumnRenamed("record_no", "msg_id")).orderBy("msg_id")
    direct = tr.file_bookings(files).orderBy("record_no")
    cols = ["bookingId", "consignmentNumber", "has_histories", "history_count"]
    assert [tuple(r) for r in back.select(*cols).collect()] == [tuple(r) for r in direct.select(*cols).collect()]
    h1 = tr.tracking_history(back).orderBy(*tr.TRACKING.columns).collect()
    h2 = tr.tracking_history(direct).orderBy(*tr.TRACKING.columns).collect()
    assert [tuple(r) for r in h1] == [tuple(r) for r in h2]


def nav(**kw):
    base = {"date": "2024-01-01", "url": "/pay", "sessionId": "s1", "localuid": "u1", "userAgent": "Agent/1.0"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})
