"""Payloads must be exactly one document, and dates render alike in every session
zone. All payloads are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from conftest import messages
from feedforge.functions.json import parse_object
from feedforge.functions.times import render_millis, utc_date
from feedforge.functions.xml import is_one_document
from feedforge.operators import pixel, tracking


def test_json_object_alone(spark):
    good = ['{"a": "x]],[]", "b": 1}', ' {"b": 1.50, "a": "x]],[]"}\n', '{"a":"x]],[]","c":[{"a":2}]}']
    bad = ['{"a":"x"} y', '{"a":"x"}{"a":"y"}', '{"a":"x"},{"a":"y"}', '{"a":"x"}] y', '{"a":"x"', "null", "[]", '[{"a":"x"}]', '"x"', "7", "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select(parse_object(F.col("v"), "a: string, b: string").alias("p")).collect()
    assert [r.p and r.p.a for r in rows] == ["x]],[]"] * 3 + [None] * len(bad) and [r.p.b for r in rows[:3]] == ["1", "1.5", None]


def test_one_xml_document(spark):
    good = ["<a/>", "<?xml version='1.0'?>\n<a x='1'><b/></a>\n", "<p:a xmlns:p='u'><b>t</b></p:a ><!-- </a> -->", "<a><![CDATA[</a>]]></a>"]
    bad = ["<a/> t", "<a></a>t", "<a></a><a></a>", "<a></a><b/>", "<a/><a/>", "<p:a><b/></p:a>"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select(is_one_document(F.col("v")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_second_root_rejects_a_tracking_message(spark):
    one = "<booking><bookingId>1</bookingId><trackingHistories/></booking>"
    found = tracking.tracking_records(messages(spark, [one, one + one, one + " t", f"<bookings>{one}{one}</bookings>"])).orderBy("msg_id").collect()
    assert [len(r._records) for r in found] == [1, 0, 0, 2]


def test_commented_out_record_is_none(spark):
    one = "<booking><bookingId>1</bookingId></booking>"
    files = spark.createDataFrame([(f"<bookings><!-- {one} -->{one}<booking><bookingId><![CDATA[<!-- 2 -->]]></bookingId></booking></bookings>",)], "content string")
    assert [r._b.bookingId for r in tracking.file_records(files).orderBy("record_no").collect()] == ["1", "<!-- 2 -->"]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/New_York"])
def test_dates_do_not_depend_on_the_session_zone(spark, zone):
    """Instants around both clock changes in Paris, and one before 1970."""
    texts = ["2026-03-29T00:30:00.000Z", "2026-03-29T02:30:00.120Z", "2026-10-25T00:30:00.000Z", "2026-10-25T01:30:59.999Z", "1969-12-31T23:59:59.001Z"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        t = F.col("t").cast("timestamp")
        rows = spark.createDataFrame([(x,) for x in texts], "t string").select(render_millis(t).alias("utc"), render_millis(t, "Europe/Paris").alias("paris"), utc_date(t).cast("string").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.utc for r in rows] == texts and [r.day for r in rows] == [x[:10] for x in texts]
    assert [r.paris for r in rows][:4] == ["2026-03-29T01:30:00.000+01:00", "2026-03-29T04:30:00.120+02:00", "2026-10-25T02:30:00.000+02:00", "2026-10-25T02:30:59.999+01:00"]


def test_landing_text_ends_at_the_next_address(spark):
    refs = ["https://a.example/pplp/1", "https://a.example?u=https://b.example/pplp", "https://a.example/PPDP/http://b.example/x"]
    log = '{"httpRequest":{"requestUrl":"http://p/i?a=b","userAgent":"u","referer":"%s"},"receiveTimestamp":"t"}'
    found = pixel.pixel_landing_pages(messages(spark, [log % r for r in refs])).orderBy("msg_id").collect()
    assert [(r.msg_id, r.landing_type) for r in found] == [(1, "ProductListPage"), (3, "ProductDetailPage")]
