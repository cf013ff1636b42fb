"""Replay-safe sinks for micro-batch jobs.

Writes to several tables are not atomic, and ``foreachBatch`` may run a
batch again after a failure. Every sink therefore writes each batch into
its own ``batch_id=N`` folder with overwrite: running batch N twice
leaves exactly one copy of its rows. Tables are read back as the union
of their batch folders.

Streaming aggregations in update mode emit the full new value of each
changed key; :func:`upsert_writer` logs those per batch and
:func:`read_upserts` keeps, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window


def batch_path(root: str, table: str, batch_id: int, scope: str | None = None) -> str:
    scoped = f"{root}/{table}" + (f"/job={scope}" if scope else "")
    return f"{scoped}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, scope: str | None = None, fmt: str = "parquet") -> None:
    """Append one micro-batch to a table, idempotently."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, table, batch_id, scope))


def publish_batch(df: DataFrame, root: str, topic: str, batch_id: int, broker: str | None = None, options: dict[str, str] | None = None) -> None:
    """Publish a string column ``value`` as one message per row.

    Messages land as Parquet rows in ``<root>/<topic>/batch_id=N``, so line
    breaks in them are kept. With ``broker``, the name of an installed
    connector's format (for example ``kafka``), they go there with its
    ``options`` instead."""
    if broker:
        df.select("value").write.format(broker).options(**{"topic": topic, **(options or {})}).mode("append").save()
    else:
        write_batch(df.select("value"), root, topic, batch_id)


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def file_key(path: Column) -> Column:
    """The ``batch_id`` of a file's rows: a hash of its path."""
    return F.concat(F.lit("f"), F.sha2(path, 256).substr(1, 16))


def replace_file_rows(df: DataFrame, loaded: DataFrame, path: str) -> None:
    """Write rows with the ``batch_id`` of their file into the table at ``path``, in place of what
    an earlier load of the files in ``loaded(batch_id)`` left there. A file that
    has no rows any more loses its old ones; other files keep theirs."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    spark, fields = df.sparkSession, [f for f in df.schema if f.name != "batch_id"]
    if not path_exists(spark, path):
        return
    there = spark.read.schema(df.schema).parquet(path).select("batch_id").distinct()
    for r in there.join(loaded, "batch_id", "left_semi").join(df.select("batch_id"), "batch_id", "left_anti").collect():
        spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(f"{path}/batch_id={r.batch_id}")


def read_sink(spark: SparkSession, root: str, table: str, schema: StructType, scope: str | None = None) -> DataFrame:
    """All rows of a sink table (empty with ``schema`` when nothing was
    written yet)."""
    path = f"{root}/{table}" + (f"/job={scope}" if scope else "")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*schema.fieldNames())


def read_messages_sink(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Messages published with :func:`publish_batch`."""
    path = f"{root}/{topic}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "value string")
    return spark.read.schema("value string").parquet(path)


def upsert_writer(root: str, table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function logging update-mode rows per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, table, batch_id)

    return write


def read_upserts(spark: SparkSession, root: str, table: str, keys: list[str], schema: StructType) -> DataFrame:
    """Current value per key: the row of the latest batch that updated it."""
    path = f"{root}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*schema.fieldNames())


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest complete version of a table written with :func:`write_version`."""
    version = _newest_version(spark, table)
    return spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(f"{table}/version={version}")


def write_version(df: DataFrame, table: str) -> None:
    """Put ``df`` in place of a table's rows, all at once: readers see the version before until
    this one is complete, which the marker that Spark writes last tells. One writer at a time."""
    version = _newest_version(df.sparkSession, table)
    df.write.mode("overwrite").parquet(f"{table}/version={0 if version is None else version + 1}")


def _newest_version(spark: SparkSession, table: str) -> int | None:
    at = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(at) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)
