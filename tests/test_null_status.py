"""Parcels whose carrier left the status out, on made-up tracking messages."""

from datetime import datetime

from feedforge.plans import parcels

ENTRY = "<trackingHistory>{}<trackingStatusOccurred>2026-03-0{}T10:00:00Z</trackingStatusOccurred><trackingCode>1</trackingCode></trackingHistory>"


def test_null_status_counts(spark, tmp_path):
    entries = ENTRY.format("", 1) + ENTRY.format("<trackingStatus>Booked</trackingStatus>", 2) + ENTRY.format("", 3)
    booking = f"<booking><bookingId>1</bookingId><consignmentNumber>C1</consignmentNumber><trackingHistories>{entries}</trackingHistories></booking>"
    at = datetime(2026, 3, 5)
    spark.createDataFrame([(1, at, booking)], "msg_id long, publish_time timestamp, value string").write.parquet(f"{tmp_path}/tracking_feed.parquet")
    spark.createDataFrame([], "path string, modified timestamp, content string").write.parquet(f"{tmp_path}/tracking_files.parquet")
    found = parcels.tracking_status_transitions(spark, str(tmp_path)).collect()
    assert {(r.from_status, r.to_status, r.transitions) for r in found} == {(None, "booked", 1), ("booked", None, 1)}
    stalled = parcels.stalled_parcels(spark, str(tmp_path), as_of=datetime(2026, 3, 20)).collect()
    assert [(r.consignment, r.status) for r in stalled] == [("C1", None)]
