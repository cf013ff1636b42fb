"""Line deduplication: drop lines that equal or almost equal an earlier line.

Equal lines meet by their hash. For the others, cut a line into ``edits + 1`` segments: another line within that many edits
still has one of them unchanged, at nearly the same place. So each line looks up,
for every length that a partner can have, the few substrings that could be such
a segment, and candidates whose bytes are similar enough in number are verified with a banded,
bit-parallel edit distance.
Lines are compared once per distinct text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ensure_checkpoint_dir
from .buckets import bucket_count, columns, deal, run_starts
from .flat import BYTE_CODES, Words, covered, free_name, mix, order_id, per_text, prefix, slices, span_hash, strings, text_hashes, with_results

#: edits between two lines at most, and bytes of the shorter one that each edit takes
EDITS, BYTES_PER_EDIT = 2, 15
NOT_BREAK = np.array([b != 10 for b in range(256)])
#: pairs of lines that a task looks at together
PAIRS = 1 << 20
#: sums of these count a line's bytes in 16 bins, four bits each
BINS = np.array([1 << 4 * (b % 16) for b in range(256)], dtype=np.uint64)


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn a into b.

    Row by row, bit i of ``reach[e]`` says that e edits lead to the cell i - edits
    off the diagonal; bits outside the band are never kept.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    where: dict[int, int] = {}
    for i, c in enumerate(b):
        where[c] = where.get(c, 0) | 1 << (i + edits)
    full = ((1 << len(b)) - 1) << edits
    reach = [band & ~((1 << edits) - 1) & ((1 << (edits + e + 1)) - 1) for e in range(edits + 1)]
    for row, c in enumerate(a):
        equal, inside = where.get(c, 0) >> row & band, full >> row & band
        new: list[int] = []
        for e in range(edits + 1):
            bits = reach[e] & equal
            if e:
                # replace, drop a byte of a, or add one of b
                bits |= reach[e - 1] & inside | reach[e - 1] >> 1
                bits |= new[e - 1] << 1 & inside << 1
            new.append(bits & band)
        reach = new
    return bool(reach[edits] >> (len(b) - len(a) + edits) & 1)


def _may_be_near(a: np.ndarray, b: np.ndarray, edits: int | np.ndarray) -> np.ndarray:
    """Which lines with these byte counts (sums of ``BINS``) can be within the edits:
    each edit changes two bins by one at most. Tells nothing apart beyond 7 edits."""
    left, total = a - b, np.zeros(len(a), dtype=np.int64)
    for _ in range(16):
        digit = ((left + 8) & 15) - 8
        total += np.abs(digit)
        left = (left - digit) >> 4
    return (total <= 2 * edits) | (edits > 7)


def _keys(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray, edits: int, most: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Segments that each line offers, and substrings it looks up in lines as long or shorter:
    the lines concerned, the hashes and whether they are look-ups. Only for pairs whose shorter
    line is long enough for ``edits`` and has less than ``most`` bytes."""
    parts = edits + 1
    for gap in range(-1, edits + 1):
        length = sizes - max(gap, 0)
        for i in range(parts):
            # the last segments are one longer when the length doesn't divide
            short, longer = length // parts, length % parts
            begin = i * short + np.maximum(0, i - (parts - longer))
            size = short + (i >= parts - longer)
            shifts = [0] if gap < 0 else range(max(-i, gap - (edits - i)), min(i, gap + edits - i) + 1)
            for shift in shifts:
                at = begin + shift
                fits = np.flatnonzero((length >= edits * BYTES_PER_EDIT) & (length < most) & (at >= 0) & (at + size <= sizes))
                first = (starts + at)[fits]
                salt = mix((length[fits] * parts + i).astype(np.uint64))
                yield fits, span_hash(sums, first, first + size[fits]) ^ salt, gap >= 0


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``kept``, the text without repeated lines, ``n_lines``
    and ``n_removed``.

    A line goes when an equal or almost equal one stands in a document with a smaller ``doc_id``, or
    earlier in the same one; lines are judged on the input. Lines almost equal each other within
    ``edits`` byte edits (UTF-8), and one edit for every ``BYTES_PER_EDIT`` bytes of the shorter one:
    in short lines, an edit makes another word. Lines end at line feeds, and empty ones don't count. Null texts keep an empty text. A document without an id comes after all
    others. New columns replace columns of the same names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n = bucket_count(docs)
    key, found = free_name(docs, "id"), free_name(docs, "places")
    docs = docs.withColumn(key, order_id())
    texts = docs.select(F.col(key).alias("id"), "text")

    def hashed_lines(part: pa.RecordBatch):
        lines = Words(part.column("text"), NOT_BREAK)
        sums = prefix(BYTE_CODES[lines.data])
        return lines, sums, text_hashes(lines.data, sums, lines.starts, lines.ends).view(np.int64)

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines, _, digest = hashed_lines(part)
            text = lines.texts()
            yield pa.RecordBatch.from_arrays([pa.array(digest), part.column("id").take(pa.array(text)), pa.array(lines.starts - lines.offsets[text])], ["line", "id", "place"])

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines, sums, digest = hashed_lines(part)
            once = np.unique(digest, return_index=True)[1]
            starts, sizes, digest = lines.starts[once], (lines.ends - lines.starts)[once], digest[once]
            bins = np.append(np.uint64(0), np.cumsum(BINS[lines.data]))
            bins = (bins[starts + sizes] - bins[starts]).view(np.int64)
            # look-ups carry the edits they allow
            found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), 0)]
            for e in range(1, edits + 1):
                most = (e + 1) * BYTES_PER_EDIT if e < edits else np.inf
                found += [(at, keys, e * ask) for at, keys, ask in _keys(sums, starts, sizes, e, most)]
            which, keys = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            asks = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
            yield deal(keys % np.uint64(n), keys=keys, lines=digest[which], bins=bins[which], asks=asks)

    def meet(group: pa.Table) -> pa.Table:
        k, line, bins, asks = columns(group, "keys", "lines", "bins", "asks")
        order = np.lexsort((line, asks, k))
        order = order[run_starts(k[order], asks[order], line[order])]
        k, line, bins, allowed = k[order], line[order], bins[order], asks[order]
        asks = allowed > 0
        own, theirs, their_bins, mine, my_bins, allowed = k[~asks], line[~asks], bins[~asks], line[asks], bins[asks], allowed[asks]
        low, high = np.searchsorted(own, k[asks], "left"), np.searchsorted(own, k[asks], "right")
        ends = np.cumsum(high - low)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + PAIRS, PAIRS))) if len(ends) else []
        found = [np.zeros((2, 0), dtype=np.int64)]
        for i, j in zip(cuts, [*cuts[1:], len(ends)]):
            many = (high - low)[i:j]
            asking = np.repeat(np.arange(i, j), many)
            at = np.arange(many.sum()) + np.repeat(low[i:j] - (np.cumsum(many) - many), many)
            near = (mine[asking] != theirs[at]) & _may_be_near(my_bins[asking], their_bins[at], allowed[asking])
            found.append(np.sort([mine[asking[near]], theirs[at[near]]], axis=0))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b}).group_by(["a", "b"]).aggregate([])

    places = cut_lineage(texts.mapInArrow(list_lines, "line long, id long, place long"))
    first = places.groupBy("line").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
    offered = texts.select("text").mapInArrow(offer, "bucket long, keys array<long>, lines array<long>, bins array<long>, asks array<long>")
    pairs = cut_lineage(offered.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct())

    # the texts of the candidates only
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    wanted = wanted.join(first, "line").select("line", "first.id", "first.place")
    wanted = wanted.groupBy("id").agg(F.collect_list(F.struct("place", "line")).alias("lines"))
    cut = F.expr("transform(lines, l -> struct(l.line as line, substring_index(cast(substring(cast(text as binary), cast(l.place + 1 as int)) as string), '\n', 1) as text))")
    lines = texts.join(wanted, "id").select(F.explode(cut).alias("l")).select("l.*").dropDuplicates(["line"])
    both = pairs.join(lines.select(F.col("line").alias("a"), F.col("text").alias("x")), "a").join(lines.select(F.col("line").alias("b"), F.col("text").alias("y")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(x.encode(), y.encode()) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            near = [within(x, y, min(edits, len(x) // BYTES_PER_EDIT, len(y) // BYTES_PER_EDIT)) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(near, type=pa.bool_()))

    near = cut_lineage(both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"))
    near = near.union(near.select("b", "a"))
    partners = near.join(first.withColumnRenamed("line", "b"), "b").groupBy(F.col("a").alias("line")).agg(F.min("first").alias("other"))
    earliest = first.join(partners, "line", "left").filter("n > 1 or other is not null").select("line", F.least("first", F.coalesce("other", "first")).alias("first"))
    gone = places.join(earliest, "line").filter(F.struct("id", "place") > F.col("first")).groupBy("id").agg(F.collect_set("place").alias("places"))
    docs = docs.join(gone.select(F.col("id").alias(key), F.col("places").alias(found)), key, "left")

    def remove(part: pa.RecordBatch) -> list:
        lines = Words(part.column("text"), NOT_BREAK)
        lists = part.column(found)
        text = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        gone = np.isin(lines.starts, lists.flatten().to_numpy() + lines.offsets[text])
        last = np.append(lines.offsets, 0)[lines.texts() + 1]
        stays = ~covered(lines.starts[gone], np.minimum(lines.ends + 1, last)[gone], len(lines.data))
        sizes = np.concatenate([[0], np.cumsum(stays)])
        return [strings(lines.raw[stays], sizes[lines.offsets]), lines.counts, per_text(gone, lines.first)]

    return with_results(docs, "kept string, n_lines long, n_removed long", remove).drop(key, found)


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``. Documents that lose all they had go;
    those that were blank before stay."""
    whole = free_name(docs, "whole")
    cut = remove_repeated_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias(whole)), **options)
    cut = cut.filter("n_removed = 0 or kept rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.select(F.col(whole).withField("text", text).alias(whole)).select(f"{whole}.*")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
