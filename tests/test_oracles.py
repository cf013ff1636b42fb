"""Queries compared with expected-result SQL run by DuckDB over the same tables."""

import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from feedforge.plans import  feeds

TABLES = ["pixel_hits", "shipment_feed", "tracking_feed", "nav_feed", "tracking_files", "category_lines"]


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


def test_feed_tables_keep_their_promises(spark, sf001):
    """Copies of a message id are equal in every column."""
    rep = feeds.duplicate_message_report(spark, sf001)
    assert rep.filter(~F.col("identical")).count() == 0
