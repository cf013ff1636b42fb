"""Readers for the raw feeds, batch or streaming.

Message feeds are normalised to ``(msg_id, publish_time, value)``: one
row per delivered message, redeliveries included. In production the
stream comes from a broker connector (for example ``format('kafka')``
with ``value`` cast to string); files with the same three columns are
used wherever no connector is installed.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MESSAGE_SCHEMA = "msg_id bigint, publish_time timestamp, value string"
TRACKING_FILES_SCHEMA = "path string, modified timestamp, content string"
CATEGORY_LINES_SCHEMA = "file_name string, line_no int, line string"

MESSAGE_FEEDS = ("pixel_hits", "shipment_feed", "tracking_feed", "nav_feed")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Batch read of one Parquet table of a tables folder."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Large inputs already arrive in many file splits and are left alone;
    a feed held in a few small files would otherwise parse on one or two
    cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a message feed as ``(msg_id, publish_time, value)``."""
    return spread(read_table(spark, tables_dir, name, MESSAGE_SCHEMA).select("msg_id", "publish_time", "value"))


def stream_messages(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a message feed stored as Parquet.

    A feed may be a single file ``<name>.parquet`` or a folder of that
    name; new files landing in the folder are picked up as new batches.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select("msg_id", "publish_time", "value")


def stream_broker(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Streaming read from a broker connector, normalised to the message
    columns. Kafka-style sources expose ``offset``/``timestamp``/``value``;
    other sources must already carry the three columns."""
    raw = spark.readStream.format(fmt).options(**options).load()
    cols = set(raw.columns)
    if {"offset", "timestamp", "value", "partition"} <= cols:
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("timestamp").alias("publish_time"),
            F.col("value").cast("string").alias("value"),
        )
    return raw.select("msg_id", "publish_time", F.col("value").cast("string").alias("value"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, modified, length)`` of every file in a folder and the folders below it. A scan passes
    over empty files, so these come from the list of names, with 1970 as the time of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    known = files.select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").toDF("path", "modified", "length")
    names = spark.createDataFrame([(re.sub("^(\\w+):///", "\\1:/", name),) for name in files.inputFiles()], "path string")
    return names.join(known, "path", "left").select("path", F.coalesce("modified", F.timestamp_seconds(F.lit(0))).alias("modified"), F.coalesce("length", F.lit(0)).alias("length"))


def _read_text(spark: SparkSession, folder: str, paths: list[str] | None, **options: str) -> DataFrame:
    text = spark.read.options(recursiveFileLookup="true", **options).text(folder)
    return text if paths is None else text.filter(F.col("_metadata.file_path").isin(paths))


def read_documents(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """``(path, content)`` of the files in a folder, or only of those in ``paths``."""
    return _read_text(spark, folder, paths, wholetext="true").select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_lines(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` of the text files in a folder, or only of those in ``paths``.

    Only a line feed ends a line. Large files are read in blocks by several tasks: a line's number
    is its place in its block, after the lines of the file's earlier blocks."""
    text = _read_text(spark, folder, paths, lineSep="\n")
    rows = text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")
    )
    blocks = rows.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(blocks, ["file_name", "_block"]).select("file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "line")
