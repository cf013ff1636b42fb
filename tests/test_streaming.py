"""Streaming jobs: batch equals stream, restarts and replays add no rows."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedforge.operators import pixel as px
from feedforge.operators import tracking as tr
from feedforge.plans.clickstream import pixel_feed
from feedforge.sources.feeds import MESSAGE_SCHEMA, read_table, stream_messages
from feedforge.streaming import jobs
from feedforge.streaming.sinks import read_sink, write_batch


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def split_feed(spark, sf001, name, parts=3, in_publish_order=False):
    """Write a feed as several files of a folder, as a stream would see it:
    either in publish-time order (as a broker delivers) or each file
    spanning the whole period (arbitrary arrival order)."""
    root = tempfile.mkdtemp(prefix="feedforge-stream-")
    feed = read_table(spark, sf001, name, MESSAGE_SCHEMA)
    target = f"{root}/{name}.parquet"
    if in_publish_order:
        ranked = feed.withColumn("_q", F.ntile(parts).over(Window.orderBy("publish_time")))
        pieces = [ranked.filter(F.col("_q") == i + 1).drop("_q") for i in range(parts)]
    else:
        pieces = [feed.filter(F.pmod(F.col("msg_id"), F.lit(parts)) == i) for i in range(parts)]
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(target)
    return root, feed


def test_pixel_stream_equals_batch_and_restart_adds_nothing(spark, sf001):
    root, feed = split_feed(spark, sf001, "pixel_hits")
    out, ck = f"{root}/out", f"{root}/ck"
    q = jobs.pixel_job(stream_messages(spark, root, "pixel_hits", max_files_per_trigger=1), out, ck)
    q.awaitTermination()
    batch = px.route_pixel(feed)
    for name, spec in px.PIXEL_TABLES.items():
        got = read_sink(spark, out, name, spec.struct_type())
        assert bag(got) == bag(px.pixel_table(batch, name)), name
    routes = read_sink(spark, out, "routes", batch.select("msg_id", "publish_time", "route", "reject_reason").schema)
    assert bag(routes) == bag(batch.select("msg_id", "publish_time", "route", "reject_reason"))
    before = routes.count()
    # restart from the same checkpoint: nothing new to read, nothing written again
    jobs.pixel_job(stream_messages(spark, root, "pixel_hits", max_files_per_trigger=1), out, ck).awaitTermination()
    assert read_sink(spark, out, "routes", routes.schema).count() == before


def test_replayed_batch_leaves_one_copy(spark):
    root = tempfile.mkdtemp(prefix="feedforge-sink-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write_batch(df, root, "t", 7)
    write_batch(df, root, "t", 7)
    write_batch(df.limit(1), root, "t", 8)
    assert read_sink(spark, root, "t", df.schema).count() == 3


def test_tracking_stream_equals_batch(spark, sf001):
    root, feed = split_feed(spark, sf001, "tracking_feed", parts=2)
    out, ck = f"{root}/out", f"{root}/ck"
    jobs.tracking_stream_job(stream_messages(spark, root, "tracking_feed", max_files_per_trigger=1), out, ck).awaitTermination()
    got = read_sink(spark, out, "tracking", tr.TRACKING.struct_type(), scope="stream")
    assert bag(got) == bag(tr.tracking_history(tr.tracking_bookings(feed)))


def test_file_job_rerun_replaces_rows(spark, sf001):
    from feedforge.sources.feeds import TRACKING_FILES_SCHEMA

    files = read_table(spark, sf001, "tracking_files", TRACKING_FILES_SCHEMA)
    out = tempfile.mkdtemp(prefix="feedforge-files-")
    jobs.tracking_file_job(files, out)
    first = read_sink(spark, out, "tracking", tr.TRACKING.struct_type(), scope="files").count()
    jobs.tracking_file_job(files, out)
    assert read_sink(spark, out, "tracking", tr.TRACKING.struct_type(), scope="files").count() == first > 0


def test_stream_and_files_share_one_tracking_table(spark, sf001):
    from feedforge.sources.feeds import TRACKING_FILES_SCHEMA

    out = tempfile.mkdtemp(prefix="feedforge-shared-")
    jobs.tracking_stream_job(stream_messages(spark, sf001, "tracking_feed"), out, f"{out}/ck").awaitTermination()
    jobs.tracking_file_job(read_table(spark, sf001, "tracking_files", TRACKING_FILES_SCHEMA), out)
    parts = [read_sink(spark, out, "tracking", tr.TRACKING.struct_type(), scope=s).count() for s in ("stream", "files")]
    assert min(parts) > 0 and spark.read.parquet(f"{out}/tracking").count() == sum(parts)


def test_second_category_load_appends_and_a_repeat_replaces(spark):
    out = tempfile.mkdtemp(prefix="feedforge-categories-")
    for load, product in ((1, "11"), (2, "22"), (2, "22")):
        lines = spark.createDataFrame([("f", 1, f"{product};7;Maison>Linge;9")], "file_name string, line_no int, line string")
        jobs.categories_job(lines, out, batch_id=load)
    assert sorted(r.productId for r in spark.read.parquet(f"{out}/categories").collect()) == ["11", "22"]


def test_feed_batch_read_matches_pixel_feed(spark, sf001):
    assert pixel_feed(spark, sf001).count() == read_table(spark, sf001, "pixel_hits").count()


def test_long_messages_are_written_by_more_tasks(spark, sf001, monkeypatch):
    """No task may have to read a whole batch because its messages are few but long."""
    root, feed = split_feed(spark, sf001, "shipment_feed")
    monkeypatch.setattr(jobs, "BYTES_PER_FILE", feed.agg(F.sum(F.octet_length("value"))).first()[0] // 3 + 1, raising=False)
    jobs.shipment_job(stream_messages(spark, root, "shipment_feed"), f"{root}/out", f"{root}/ck").awaitTermination()
    log = spark.read.parquet(f"{root}/out/bookings_log")
    assert len(log.inputFiles()) == 3 and log.count() == feed.count()


def test_manifest_branch_leaves_long_messages_spread(spark, sf001, monkeypatch):
    """With the manifest lines switched on, the booking tables are still written by several tasks, and each message is flagged once."""
    root, feed = split_feed(spark, sf001, "shipment_feed")
    monkeypatch.setattr(jobs, "BYTES_PER_FILE", feed.agg(F.sum(F.octet_length("value"))).first()[0] // 3 + 1, raising=False)
    jobs.shipment_job(stream_messages(spark, root, "shipment_feed"), f"{root}/out", f"{root}/ck", manifests=True).awaitTermination()
    assert all(len(spark.read.parquet(f"{root}/out/{t}").inputFiles()) > 1 for t in ("orders", "details", "bookings_topic", "bookings_log"))
    assert bag(spark.read.parquet(f"{root}/out/manifests_log").select("msg_id")) == bag(feed.select("msg_id"))


def test_a_large_batch_from_few_files_gets_more_tasks_than_cores(spark, sf001, monkeypatch):
    """Compressed files hold far more text than their splits suggest; the share of one task may not grow with the batch."""
    root, feed = split_feed(spark, sf001, "shipment_feed")
    files = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(jobs, "BYTES_PER_FILE", feed.agg(F.sum(F.octet_length("value"))).first()[0] // files + 1)
    jobs.shipment_job(stream_messages(spark, root, "shipment_feed"), f"{root}/out", f"{root}/ck", manifests=True).awaitTermination()
    log = spark.read.parquet(f"{root}/out/bookings_log")
    assert len(log.inputFiles()) == files and log.count() == feed.count()
