"""Checkpoints that free the shuffle files behind them."""

import glob
import time

from pyspark.sql import functions as F

from feedforge.session import FREE_SHUFFLES, cut_lineage


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data")}


def test_checkpoint_keeps_rows_and_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    kept = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert {r.k: r["count"] for r in kept.collect()} == {k: len(range(k, 1000, 7)) for k in range(7)}
