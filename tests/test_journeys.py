"""Campaign credit, search follow-ups, cohorts and category history against plain
Python over the sf0.01 feed and over rows made up for the tests."""

import random
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from feedforge.operators.sessions import running_max
from feedforge.streaming.jobs import upsert_categories
from test_visits_brute_force import events


def test_running_max_joins_as_of_and_looks_ahead(spark):
    """One busy key over many spans, equal times, and keys without a value."""
    r = random.Random(2)
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", r.randrange(-400, 400), r.randrange(50) if r.random() < 0.2 else None) for i in range(900)]
    found = running_max(spark.createDataFrame(rows, "id int, k string, at long, v int"), ["k"], "at", {"upto": (F.col("v"), False), "before": (F.col("v"), True)}, 25)
    assert found.count() == 900
    for x in found.collect():
        mine = [(at, v) for _, k, at, v in rows if k == x.k and v is not None]
        assert x.upto == max((v for at, v in mine if at <= x.at), default=None)
        assert x.before == max((v for at, v in mine if at < x.at), default=None)


def feed_rows():
    """Products restated, unchanged, changed and changed back in weekly files."""
    r = random.Random(5)
    days = [date(2026, 3, 2) + timedelta(7 * i) for i in range(6)]
    rows = [(f"in/cat_{d}_{r.randrange(2)}.csv", str(p), str(r.randrange(3)), "A>B", "") for d in days for p in range(30) for _ in range(r.randrange(4))]
    return days, rows


def test_upserted_categories(spark, tmp_path):
    """Files in order, again, and late give the table that one merge of all gives."""
    _, rows = feed_rows()
    files = sorted({r[0] for r in rows})
    frame = lambda names: spark.createDataFrame([r for r in rows if r[0] in names], "file_name string, productId string, categoryId string, arbo string, docId string")
    result = lambda df: sorted(tuple(r) for r in df.collect())
    everything = result(upsert_categories(frame(files), str(tmp_path / "all")))
    for name in [files[1], files[0], *files[2:], files[3]]:
        table = result(upsert_categories(frame([name]), str(tmp_path / "one by one")))
    assert table == everything
    (tmp_path / "all" / "version=1").mkdir()  # what a merge that broke off leaves
    assert result(upsert_categories(frame([]), str(tmp_path / "all"))) == everything
