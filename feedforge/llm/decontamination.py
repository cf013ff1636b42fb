"""Benchmark decontamination: find test passages in training texts.

The benchmark's word windows form a hash set that every task holds;
training texts are scanned once, window by window. A hash hit counts only
after the words themselves have been compared.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .flat import ALPHANUMERIC, Words, free_name, with_results

WIDTH = 13
#: Benchmark text that one scan holds; a larger benchmark takes more scans.
BLOCK_BYTES = 32 << 20


class Windows:
    """The distinct word windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        words = Words(pa.array([text for _, text in items], type=pa.string()), ALPHANUMERIC, lower=True)
        hashes, owner = words.hashes(), words.texts()
        self.by_width: dict[int, dict[int, list]] = defaultdict(dict)
        short = np.where(words.counts < width, words.counts, width)
        for size in np.unique(short[short > 0]).tolist():
            at, found = words.windows(hashes, size)
            mine = short[owner[at]] == size
            for i, h in zip(at[mine].tolist(), found[mine].tolist()):
                text = _words(words, i, size)
                same = self.by_width[size].setdefault(h, [])
                entry = next((e for e in same if e[0] == text), None) or (text, set())
                if not entry[1]:
                    same.append(entry)
                entry[1].add(items[owner[i]][0])
        self.sets = {}
        for size, known in self.by_width.items():
            hashes = np.array(sorted(known), dtype=np.uint64)
            likely = np.zeros(1 << 20, dtype=bool)  # rules most windows out at the cost of one look-up
            likely[hashes & np.uint64((1 << 20) - 1)] = True
            self.sets[size] = hashes, likely

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, list[set]]:
        """Start and end of every verified hit, and the items found in each text."""
        starts, ends, items = [], [], [set() for _ in words.counts]
        hashes, owner = words.hashes(), words.texts()
        for size, (known, likely) in self.sets.items():
            at, found = words.windows(hashes, size)
            maybe = np.flatnonzero(likely[found & np.uint64((1 << 20) - 1)])
            maybe = maybe[np.isin(found[maybe], known)]
            for i, h in zip(at[maybe].tolist(), found[maybe].tolist()):
                text = _words(words, i, size)
                for same, names in self.by_width[size][h]:
                    if same == text:
                        starts.append(i)
                        ends.append(i + size)
                        items[owner[i]] |= names
        return np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64), items


def _words(words: Words, first: int, n: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first : first + n], words.ends[first : first + n]))


def _blocks(benchmark: DataFrame, id_column: str) -> list[DataFrame]:
    """The benchmark in parts of about ``BLOCK_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), "text").filter("text is not null")
    return [items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == i) for i in range(n)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, id_column: str = "item_id") -> DataFrame:
    """``docs(text, ...)`` with ``n_words``, ``n_hit`` (words inside benchmark
    windows), ``spans`` (their ``[start, end)`` word ranges) and ``items``
    (ids of the items found, sorted as strings).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case. A window is ``width`` words of an item; an item with fewer
    words is one window. Null texts, empty texts and items without words match
    nothing. An item without an id counts as the item "". New columns replace
    columns of the same names.

    Tasks hold one block of the benchmark at a time: a benchmark larger than
    ``BLOCK_BYTES`` is scanned for in turn, one pass after the other.
    """
    hits = free_name(docs, "hits")
    docs = docs.withColumn(hits, F.array().cast("array<struct<start:long,end:long>>")).withColumn("items", F.array().cast("array<string>"))
    for block in _blocks(benchmark, id_column):
        windows = docs.sparkSession.sparkContext.broadcast(Windows([(r.id or "", r.text) for r in block.toLocalIterator()], width))

        def search(part: pa.RecordBatch, windows=windows) -> list:
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            starts, ends, items = windows.value.find(words)
            before, spans = part.column(hits), []
            own = words.texts()[starts]
            order = np.argsort(own, kind="stable")
            cuts = np.searchsorted(own[order], np.arange(len(items) + 1))
            for i, first in enumerate(words.first[:-1].tolist()):
                mine = order[cuts[i] : cuts[i + 1]]
                found = before[i].as_py() + [{"start": a - first, "end": b - first} for a, b in zip(starts[mine].tolist(), ends[mine].tolist())]
                spans.append(merged(found))
            names = [sorted({*a, *b}) if b else a for a, b in zip(part.column("items").to_pylist(), items)]
            return [spans, names, words.counts]

        docs = with_results(docs, f"`{hits}` array<struct<start:long,end:long>>, items array<string>, n_words long", search)
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.withColumn("n_hit", n_hit).withColumn("spans", F.col(hits)).drop(*({hits} - {"spans"}))


def merged(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


#: A document counts as contaminated from 5% of its words on.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages make up 5% or more of."""
    found, columns = free_name(docs, "found"), docs.columns
    kept = find_contamination(docs.select("text", F.struct(*columns).alias(found)), benchmark).filter(f"not ({CONTAMINATED})")
    return kept.select(f"{found}.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how much of them, and which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"),
    )
