"""The ingestion jobs: streams (and two batch loads) into typed tables.

Each streaming job reads a message stream, assigns its event-time
windows, and in ``foreachBatch`` parses the batch once, persists it and
writes every route from that single parse: the typed tables, the
rejects (raw payload plus reason) and a per-message log. The streaming
checkpoint makes a restart resume after the last committed batch, and
the batch-folder sinks make a replayed batch harmless.

``trigger`` accepts the keyword form of ``DataStreamWriter.trigger``
(``{'availableNow': True}`` to drain what is there and stop, or
``{'processingTime': '10 seconds'}`` for a running job).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import categories as cat
from ..operators import manifests as mf
from ..operators import navigation as nv
from ..operators import pixel as px
from ..operators import shipments as sh
from ..operators import tracking as tr
from ..operators.quality import REJECT
from ..operators.windows import sliding_windows, tumbling_windows
from ..sources.feeds import list_files, read_documents, read_lines, spread
from .sinks import file_key, publish_batch, read_current, read_sink, replace_file_rows, write_batch, write_version

DRAIN = {"availableNow": True}


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**(trigger or DRAIN)).start()


def _persisted(batch: DataFrame) -> DataFrame:
    return batch.persist(StorageLevel.MEMORY_AND_DISK)


ROWS_PER_FILE, BYTES_PER_FILE = 1_000_000, 64 << 20


def _file_count(batch: DataFrame, payload: str = "value") -> int:
    """How many files a table gets from a batch: one for ``ROWS_PER_FILE`` messages or ``BYTES_PER_FILE`` of
    ``payload``. The task that writes a file reads that part of the batch, so long messages need more files."""
    rows, size = batch.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(payload)), F.lit(0))).first()
    return max(1, -(-rows // ROWS_PER_FILE), -(-size // BYTES_PER_FILE))


def _sized(df: DataFrame, files: int) -> DataFrame:
    """Write at most so many files: a small micro-batch becomes one file per table instead of one per partition."""
    return df.coalesce(files) if files < df.rdd.getNumPartitions() else df


def _spread(batch: DataFrame, payload: str = "value") -> DataFrame:
    """Parse a micro-batch on every core even when it came from a few small
    files, and with a partition for every ``BYTES_PER_FILE`` of ``payload``: files
    are compressed, so their splits can hold many times their size in messages."""
    parts = _file_count(batch, payload)
    return batch.repartition(parts) if parts > batch.rdd.getNumPartitions() else spread(batch)


# --- pixel ----------------------------------------------------------------------


def pixel_job(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route pixel messages into the five clickstream tables, the rejects
    and the ``routes`` log (one row per message with its destination)."""
    windowed = tumbling_windows(stream, size="10 seconds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = _persisted(px.route_pixel(_spread(batch)))
        files = _file_count(routed)
        for name in px.PIXEL_TABLES:
            write_batch(_sized(px.pixel_table(routed, name), files), out, name, batch_id)
        write_batch(_sized(px.pixel_rejects(routed), files), out, "rejects", batch_id)
        log = routed.select("msg_id", "publish_time", "window_start", "window_end", "route", REJECT)
        write_batch(_sized(log, files), out, "routes", batch_id)
        routed.unpersist()

    return _start(windowed, handle, checkpoint, trigger, "pixel_job")


# --- shipments --------------------------------------------------------------------


def shipment_job(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    namespace: str = sh.NAMESPACE,
    zone: str = "UTC",
    manifests: bool = False,
) -> StreamingQuery:
    """Flatten booking XML into orders, shipments, labels and details,
    publish one JSON message per booked document, write rejects and a
    per-message ``bookings_log``. With ``manifests=True`` the manifest
    lines of the same stream also go to the manifests table and topic;
    the booking outputs are unchanged either way."""
    windowed = tumbling_windows(stream, size="2 minutes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = _persisted(sh.parse_bookings(_spread(batch), namespace, zone))
        files = _file_count(docs)
        for name, fn in (
            ("orders", sh.shipment_orders),
            ("shipments", sh.shipment_shipments),
            ("labels", sh.shipment_labels),
            ("details", sh.shipment_details),
        ):
            spec = sh.BOOKING_TABLES[name]
            table_rows = fn(docs).filter(F.col(REJECT).isNull()).select(*[F.col(f.name).cast(f.type) for f in spec.fields])
            write_batch(_sized(table_rows, files), out, name, batch_id)
        write_batch(_sized(sh.shipment_rejects(docs), files), out, "rejects", batch_id)
        publish_batch(_sized(sh.shipment_json(docs), files), out, "bookings_topic", batch_id)
        counts = sh.booking_row_counts(docs).select(
            "msg_id", "publish_time", "window_start", "window_end", "status",
            "order_rows", "shipment_rows", "label_rows", "detail_rows", "refused_rows", "units",
        )
        write_batch(_sized(counts, files), out, "bookings_log", batch_id)
        if manifests:
            flagged = mf.manifest_flags(batch, zone)
            events = flagged.filter("is_manifest")
            write_batch(mf.manifest_rows(events), out, "manifests", batch_id)
            publish_batch(mf.manifest_json(events), out, "manifests_topic", batch_id)
            write_batch(flagged.select("msg_id", "publish_time", "is_manifest"), out, "manifests_log", batch_id)
        docs.unpersist()

    return _start(windowed, handle, checkpoint, trigger, "shipment_job")


# --- parcel tracking -------------------------------------------------------------


def tracking_stream_job(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, sliding: bool = False) -> StreamingQuery:
    """Append one tracking row per history entry of every booking in each
    message to the shared ``tracking`` table (scope ``stream``), and
    write rejects. Sliding windows are assigned only when asked for, and
    then only to the per-message log: entries are written once."""
    windowed = stream

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _spread(batch)
        bookings = _persisted(tr.tracking_bookings(batch))
        files = _file_count(bookings)
        write_batch(_sized(tr.tracking_history(bookings), files), out, "tracking", batch_id, scope="stream")
        write_batch(_sized(tr.tracking_rejects(batch), files), out, "rejects", batch_id, scope="stream")
        if sliding:
            write_batch(sliding_windows(batch.select("msg_id", "publish_time")), out, "windows_log", batch_id)
        bookings.unpersist()

    return _start(windowed, handle, checkpoint, trigger, "tracking_stream_job")


def _record_loads(feed: str, loaded: DataFrame, rows: DataFrame, rejects: DataFrame, out: str) -> None:
    """Note in the ledger what each file of ``loaded(path, modified, length)`` gave, in place of its earlier entry."""
    one = lambda df, row, reject: df.select("path", F.lit(row).alias("row"), F.lit(reject).alias("reject"))
    counts = one(rows, 1, 0).unionByName(one(rejects, 0, 1)).groupBy("path").agg(F.sum("row").alias("rows_loaded"), F.sum("reject").alias("rejects"))
    entries = loaded.join(counts, "path", "left").select(
        file_key(F.col("path")).alias("batch_id"), "path", F.lit(feed).alias("feed"), "modified", "length", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_loaded", "rejects")]
    )
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/ledger")


def tracking_file_job(files: DataFrame, out: str, loaded: DataFrame | None = None) -> None:
    """Load export files (``path``, ``content``) into the shared tracking
    table, scope ``files``, their bad records into the rejects, and what each gave into the ledger. Each file's rows go to a folder
    of its own, so loading a file again replaces its rows instead of adding them. ``loaded(path, modified, length)``
    describes the files where they were read from a folder."""
    if loaded is None:
        loaded = files.select("path", F.lit(None).cast("timestamp").alias("modified"), F.octet_length("content").cast("long").alias("length"))
    keys = loaded.select(file_key(F.col("path")).alias("batch_id"))
    records = _persisted(tr.file_records(files.select("path", "content", file_key(F.col("path")).alias("batch_id"))))
    rows = tr.tracking_history(tr.record_bookings(records), ["batch_id", "path"])
    rejects = tr.record_rejects(records).select("batch_id", "path", "record_no", "value", REJECT)
    replace_file_rows(rows.drop("path"), keys, f"{out}/tracking/job=files")
    replace_file_rows(rejects, keys, f"{out}/rejects/job=files")
    _record_loads("tracking", loaded, rows, rejects, out)
    records.unpersist()


def category_file_job(lines: DataFrame, out: str, loaded: DataFrame, delimiter: str = ";") -> None:
    """Load the lines (``file_name``, ``line_no``, ``line``) of the files in ``loaded(path, modified, length)`` into the
    categories table and its rejects, scope ``files``, and what each gave into the ledger, in place of what
    the same files gave before."""
    keys = loaded.select(file_key(F.col("path")).alias("batch_id"))
    parsed = _persisted(cat.categories(lines.withColumn("batch_id", file_key(F.col("file_name"))).withColumn("path", F.col("file_name")), delimiter))
    rows, rejects = parsed.filter(F.col(REJECT).isNull()), parsed.filter(F.col(REJECT).isNotNull())
    replace_file_rows(rows.select("batch_id", "file_name", *cat.CATEGORIES.columns), keys, f"{out}/categories/job=files")
    replace_file_rows(rejects.select("batch_id", "file_name", "line_no", "line", REJECT), keys, f"{out}/category_rejects/job=files")
    _record_loads("categories", loaded, rows, rejects, out)
    parsed.unpersist()


LEDGER_SCHEMA = "path string, feed string, modified timestamp, length long, rows_loaded long, rejects long"


def load_exports(spark: SparkSession, tracking: str, categories: str, out: str) -> DataFrame:
    """Load the files lying in two drop folders, tracking exports and category feeds, each once, and return
    the ledger: a row for each file with its ``rows_loaded`` and ``rejects``.

    A file counts as new when the ledger does not hold it with its size and time of change. So a rerun loads
    nothing, a late file adds its rows, and a corrected one replaces what it gave, even if that is nothing now.
    A file enters the ledger after its rows; a run that breaks off before loads it again, to the same end.
    Only one load may run at a time."""
    for feed, folder in (("tracking", tracking), ("categories", categories)):
        known = read_ledger(spark, out).filter(F.col("feed") == feed)
        new = list_files(spark, folder).join(known, ["path", "modified", "length"], "left_anti").collect()
        if not new:
            continue
        paths, loaded = [f.path for f in new], spark.createDataFrame(new, "path string, modified timestamp, length long")
        if feed == "tracking":
            tracking_file_job(read_documents(spark, folder, paths), out, loaded)
        else:
            category_file_job(read_lines(spark, folder, paths), out, loaded)
    return read_ledger(spark, out)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """What every loaded file gave."""
    return read_sink(spark, out, "ledger", StructType.fromDDL(LEDGER_SCHEMA))


def republish_job(files: DataFrame, out: str, batch_id: int, fmt: str = "text", broker: str | None = None, options: dict[str, str] | None = None) -> None:
    """One pass over export files: publish each booking record as one
    message (text form, or a booking document with ``fmt='xml'``).
    ``batch_id`` names the pass: another one adds messages, the same one
    replaces its own. ``broker`` and ``options`` are those of
    :func:`publish_batch`; a broker keeps what an earlier pass sent."""
    recs = tr.file_records(files).filter(F.col("_b").isNotNull())
    render = tr.booking_xml if fmt == "xml" else tr.booking_text
    publish_batch(recs.select(render(F.col("_b")).alias("value")), out, "bookings_text_topic", batch_id, broker, options)


# --- navigation and categories --------------------------------------------------


def navigation_job(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append valid navigation events to the ``navigation`` table and the
    others to the rejects."""
    windowed = tumbling_windows(stream, size="10 seconds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = _persisted(nv.navigation_events(_spread(batch)))
        files = _file_count(ev)
        write_batch(_sized(ev.filter(F.col(REJECT).isNull()).select(*nv.NAVIGATION.columns), files), out, "navigation", batch_id)
        write_batch(_sized(ev.filter(F.col(REJECT).isNotNull()).select("msg_id", "publish_time", "value", REJECT), files), out, "rejects", batch_id)
        ev.unpersist()

    return _start(windowed, handle, checkpoint, trigger, "navigation_job")


def categories_job(lines: DataFrame, out: str, batch_id: int, delimiter: str = ";") -> None:
    """Load feed lines (``file_name``, ``line_no``, ``line``) into the
    categories table and the rejects. ``batch_id`` names the load: another
    one appends, the same one replaces its own rows."""
    parsed = _persisted(cat.categories(lines, delimiter))
    write_batch(parsed.filter(F.col(REJECT).isNull()).select(*cat.CATEGORIES.columns), out, "categories", batch_id)
    write_batch(parsed.filter(F.col(REJECT).isNotNull()).select("file_name", "line_no", "line", REJECT), out, "rejects", batch_id)
    parsed.unpersist()


CURRENT_CATEGORIES = "productId string, categoryId string, arbo string, docId string, source_file string"


def upsert_categories(loaded: DataFrame, table: str) -> DataFrame:
    """Merge rows of the categories table, with their ``file_name``, into the current mapping stored at ``table``,
    and return it.

    A product's rows are replaced as a whole by those of a later file, by the date in its name. So a file
    applied again, or after a later one, changes nothing. Readers see the old table until the new one is complete."""
    spark, schema = loaded.sparkSession, StructType.fromDDL(CURRENT_CATEGORIES)
    stored = read_current(spark, table, schema).withColumnRenamed("source_file", "file_name")
    write_version(cat.current_categories(stored.unionByName(loaded.select(*stored.columns))), table)
    return read_current(spark, table, schema)
