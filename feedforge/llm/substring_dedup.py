"""Substring deduplication: cut passages that an earlier document has too.

Every run of ``width`` words gets a Rabin-Karp hash. Hashes meet their
equals in shuffled buckets, and each document gets back those of its
windows that also start in a document with a smaller id. Overlapping
windows merge into maximal removal intervals.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .flat import Words, covered, free_name, joined, order_id, per_text, with_results
from .repeats import listed, repeated_values

WIDTH = 13


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``kept``, the words that stay joined by
    one space, ``n_words`` and ``n_removed``.

    Words are what stands between ASCII white space, unchanged. A word goes
    when a window of ``width`` words covers it whose words also start in a
    document with a smaller ``doc_id``; windows are judged on the input, not on
    what is left. Rows that repeat a ``doc_id`` don't take words from each
    other. A document without an id comes after all others. Null and empty
    texts have no words and keep an empty text. New columns replace columns of
    the same names.
    """

    def windows(column: pa.Array):
        words = Words(column)
        at, hashes = words.windows(words.hashes(), width)
        return hashes, words.texts()[at]

    key, found = free_name(docs, "id"), free_name(docs, "repeated")
    docs = docs.withColumn(key, order_id())
    repeated = repeated_values(docs.select(F.col(key).alias("id"), "text"), windows, first_too=False)
    docs = docs.join(repeated.select(F.col("id").alias(key), F.col("values").alias(found)), key, "left")

    def cut(part: pa.RecordBatch) -> list:
        words = Words(part.column("text"))
        at, hashes = words.windows(words.hashes(), width)
        at = at[listed(hashes, words.texts()[at], part.column(found))]
        gone = covered(at, at + width, len(words.starts))
        return [joined(words, ~gone), words.counts, per_text(gone, words.first)]

    return with_results(docs, "kept string, n_words long, n_removed long", cut).drop(key, found)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
