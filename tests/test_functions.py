from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from feedforge.functions.text import capitalize_first, int32_or_null, plain_number_or_null, split_keep_leading
from feedforge.functions.times import millis_instant, navigation_instant, render_millis, rfc3339_instant, tracking_instant


def jvm_split(s, d):
    """The JVM String.split rule, written out for comparison."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = ["", "a", "|", "||", "a|", "a||", "|a", "||a||", "a||b", "a|b|c|", "é|ü|", "\n|", "a\n|"]


def test_split_matches_jvm_rule(spark):
    df = spark.createDataFrame([(c,) for c in CASES] + [(None,)], "s string")
    got = {r.s: r.p for r in df.select("s", split_keep_leading(F.col("s"), "|").alias("p")).collect()}
    for c in CASES:
        assert got[c] == jvm_split(c, "|"), c
    assert got[None] is None


def test_split_literal_multichar_delimiter(spark):
    df = spark.createDataFrame([("a;.b;.;.",), (";.x",)], "s string")
    got = [r.p for r in df.select(split_keep_leading(F.col("s"), ";.").alias("p")).collect()]
    assert got == [["a", "b"], ["", "x"]]


def test_capitalize_first(spark):
    df = spark.createDataFrame([("uk",), ("fr",), ("éa",), ("Ab",)], "s string")
    assert [r.c for r in df.select(capitalize_first(F.col("s")).alias("c")).collect()] == ["Uk", "Fr", "Éa", "Ab"]


@pytest.mark.parametrize(
    "text,expected",
    [("2", 2), ("+3", 3), ("-7", -7), ("2.0", None), (" 3", None), ("", None), ("2147483647", 2147483647), ("2147483648", None), ("x", None)],
)
def test_int32(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(int32_or_null(F.col("s")).alias("v")).first().v
    assert got == expected


def test_int32_trim(spark):
    got = spark.createDataFrame([(" 2 ",), ("\t5\n",), ("x",)], "s string").select(int32_or_null(F.col("s"), trim=True).alias("v"))
    assert [r.v for r in got.collect()] == [2, 5, None]


@pytest.mark.parametrize("text,expected", [("59.90", 59.9), ("59,90", None), ("nan", None), ("12.5d", None), ("", None), ("-3", -3.0), ("1.", None)])
def test_plain_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(plain_number_or_null(F.col("s")).alias("v")).first().v
    assert got == expected


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc).replace(tzinfo=None)


def test_millis_instant_and_render(spark):
    rows = [
        ("2026-03-10T20:00:45.272+01:00", "2026-03-10T19:00:45.272Z"),
        ("2026-03-10T20:00:45.5Z", "2026-03-10T20:00:45.500Z"),
        ("2026-03-10T20:00:45Z", None),
        ("2026-02-30T20:00:45.100Z", None),
        ("2026-03-10T20:00:45.1234Z", None),
        (" 2026-03-10T20:00:45.272Z", None),
        ("2026-03-10T20:00:45.272Zx", None),
    ]
    df = spark.createDataFrame(rows, "s string, want string")
    got = df.select("want", render_millis(millis_instant(F.col("s"))).alias("got")).collect()
    for r in got:
        assert r.got == r.want


def test_render_in_other_zone(spark):
    df = spark.createDataFrame([("2026-03-10T19:00:45.272Z",), ("2026-07-10T19:00:45.272Z",)], "s string")
    got = [r.v for r in df.select(render_millis(millis_instant(F.col("s")), "Europe/Paris").alias("v")).collect()]
    assert got == ["2026-03-10T20:00:45.272+01:00", "2026-07-10T21:00:45.272+02:00"]


def test_rfc3339_nanoseconds_truncate(spark):
    v = spark.createDataFrame([("2026-03-05T17:48:16.158978576Z",), ("2026-03-05 17:48:16Z",)], "s string").select(
        rfc3339_instant(F.col("s")).alias("t")
    )
    got = [r.t for r in v.collect()]
    assert got[0] == utc(2026, 3, 5, 17, 48, 16, 158978)
    assert got[1] is None


def test_tracking_instant_forms(spark):
    rows = [("2026-03-12T16:55:08",), ("2026-03-12T16:55:08+02:00",), ("12/03/2026 16:55",), ("2026-03-12T16:55:08Z",), ("bad",)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(tracking_instant(F.col("s")).alias("t")).collect()]
    assert got == [utc(2026, 3, 12, 15, 55, 8), utc(2026, 3, 12, 14, 55, 8), utc(2026, 3, 12, 15, 55), utc(2026, 3, 12, 16, 55, 8), None]


def test_navigation_instant_forms(spark):
    rows = [("2026-03-07T12:36:15.321Z",), ("2026-03-07T12:36:15+01:00",), ("2026-03-07 12:36:15",), ("2026-03-07",), ("07/03/2026",)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(navigation_instant(F.col("s")).alias("t")).collect()]
    assert got == [utc(2026, 3, 7, 12, 36, 15, 321000), utc(2026, 3, 7, 11, 36, 15), utc(2026, 3, 7, 12, 36, 15), utc(2026, 3, 7), None]
