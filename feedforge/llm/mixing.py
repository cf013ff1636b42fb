"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. The documents of a source stand
in a fixed order, each with the same expected number of copies; prefix
sums of these expectations, shifted by one random offset, cross an integer
boundary for every copy the mix takes. As documents stand in order of
size, what one takes too much its neighbours take too little, and the
words taken stay within one document of the target.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .flat import Words, free_name, order_id, with_results

MOST_COPIES = 3


def numbered(df: DataFrame, group: list[str], order: list) -> DataFrame:
    """``df`` with ``rank``, each row's place (from 0) in its group by ``order``.

    One distributed sort; the ranks follow from each partition's row counts,
    so a group of any size stays spread over its partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*group, *order).withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("_part", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group or [F.lit(0)]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = " and ".join(f"a.`{c}` <=> b.`{c}`" for c in ["_part", *group])
    return placed.alias("a").join(parts.alias("b"), F.expr(same)).select(*[f"a.`{c}`" for c in df.columns], F.expr("_at + _shift").alias("rank"))


def targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sources(source_size, weight, ...)`` with ``target``: all sizes shared by
    weight, no source above ``most`` times its size, the excess shared again."""
    size, weight = F.col("source_size") * most, F.col("weight")
    level = -1.0
    while True:  # the share of a unit of weight only grows, and each pass caps a source or ends
        full = size < F.lit(level) * weight
        total, taken, open_ = sources.agg(F.sum("source_size"), F.sum(F.when(full, size)), F.sum(F.when(~full, weight))).first()
        new = ((total or 0) - (taken or 0)) / open_ if open_ else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.least(size.cast("double"), F.lit(level) * weight))


def mix(docs: DataFrame, weights: DataFrame, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with ``size`` (words), ``source_size``,
    ``target`` and ``copies``, how often the mix takes the document.

    ``weights(source, weight)`` gives each source's weight; a null source is a
    source, and one without weight takes nothing. Words are what stands between
    ASCII white space; null texts have none. Equal rows take equally many copies.
    The same input and seed give the same mix. New columns replace columns of the
    same names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = [free_name(docs, "id"), free_name(docs, "digest")]
    docs = with_results(docs, "size long", lambda part: [Words(part.column("text")).counts])
    docs = docs.withColumn(key[0], order_id()).withColumn(key[1], F.xxhash64("source", "text"))
    units = docs.groupBy("source", *key, "size").agg(F.count("*").alias("rows"))
    units = units.withColumn("words", F.col("size") * F.col("rows"))
    units = numbered(units, ["source"], ["words", *key])
    sizes = units.groupBy("source").agg(F.sum("words").alias("source_size")).alias("s")
    sizes = sizes.join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select("s.source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"))
    sizes = targets(sizes.checkpoint(), most).alias("s")
    offset = F.lit(random.Random(seed).randrange(1 << 16) / (1 << 16))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(offset + (F.col("rank") + 1) * rate) - F.floor(offset + F.col("rank") * rate)
    taken = units.alias("u").join(sizes, F.expr("u.source <=> s.source")).select(*key, "source_size", "target", copies.alias("copies"))
    docs = docs.drop("source_size", "target", "copies")
    return docs.join(taken, key).drop(*key)


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt to the sources in order of code points, null last, again and again."""
    sources = numbered(docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()])
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"))


def repeat_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of ``docs``."""
    whole = free_name(docs, "whole")
    taken = mix(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias(whole)), weights, **options)
    return taken.filter("copies > 0").select(whole, F.explode(F.sequence(F.lit(1), "copies"))).select(f"{whole}.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, next to its source's target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix(docs, cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
