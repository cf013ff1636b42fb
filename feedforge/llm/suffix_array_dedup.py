"""Suffix-array deduplication: cut byte strings that also start earlier.

Strings of ``width`` bytes that are equal share the least hash among their
inner half-width strings, their anchor. Anchors that occur once are out;
the text around the others is cut into pieces, one a run of windows with
the same anchor place, and equal anchors meet. Where the pieces of an anchor
differ, their Burrows-Wheeler transforms, built shard by shard, are merged by
refining the interleave by two symbols a round; rows that stand alone in their
block leave it. What still stands in one block after ``width`` symbols shares a
prefix of ``width`` bytes: the repeated intervals, found without sorting all
suffixes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .buckets import bucket_count, columns, deal, run_starts
from .flat import BYTE_CODES, covered, free_name, mix, order_id, per_text, prefix, slices, span_hash, text_bytes, text_hashes, with_results
from .repeats import listed, repeated_values

WIDTH, SHARD_SYMBOLS = 100, 1 << 18
#: Transforms of about so many symbols are merged at once; pieces of one anchor always are
MERGED_SYMBOLS = 1 << 19


def anchored(column: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor place: the anchor, the first window's start in the
    flat bytes, the end of the last window, the text, and a hash of all their bytes."""
    data, offsets = text_bytes(column)
    half = width // 2
    sums = prefix(BYTE_CODES[data])
    at = np.arange(max(0, len(data) - half + 1))
    least, place, span = span_hash(sums, at, at + half), at, 1
    while span < width - half + 1:  # least of ever wider stretches
        step = min(span, width - half + 1 - span)
        place = np.where(least[:-step] <= least[step:], place[:-step], place[step:])
        least, span = np.minimum(least[:-step], least[step:]), span + step
    sizes = np.maximum(np.diff(offsets) - width + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    anchors = least[starts]
    first = np.flatnonzero(run_starts(place[starts], text))
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + width
    return anchors[first], begin, end, text[first], text_hashes(data, sums, begin, end)


def _tied(new: np.ndarray) -> np.ndarray:
    """Which places of sorted values share theirs, from where runs begin."""
    return np.flatnonzero(~new | ~np.append(new[1:], True))


def _transform(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard of pieces, each closed by a mark of its own (0
    in the transform), and the suffixes' places in the pieces set end to end with their marks."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    text[ends] = 0
    rank = text + len(pieces)
    rank[ends] = np.arange(len(pieces))
    order = np.argsort(rank)
    new = run_starts(rank[order])
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    at, step = _tied(new), 1
    while len(at):  # only suffixes that aren't in their final place yet are sorted again
        open_ = order[at]
        key = rank[open_] << 32 | rank[open_ + step]
        by = np.argsort(key)
        open_, new = open_[by], run_starts(key[by])
        order[at] = open_
        rank[open_] = at[np.flatnonzero(new)][np.cumsum(new) - 1]
        at, step = at[_tied(new)], step * 2
    return text[order - 1].astype(np.uint16), order


def repeated_intervals(shards: list[list[bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings of ``width`` bytes that occur more than once, in the pieces of all
    shards set end to end with one mark after each, and the number of each string."""
    parts = [_transform(s) for s in shards]
    bases = np.cumsum([0, *(len(p[0]) for p in parts)])
    symbols, places = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] + b for p, b in zip(parts, bases)])
    # the row, in the same transform, of the suffix that is one symbol longer
    longer = np.empty(len(symbols), dtype=np.int64)
    for (own, _), base in zip(parts, bases):
        longer[base + np.argsort(own, kind="stable")] = np.arange(base, base + len(own))
    # two symbols a round; the bytes of UTF-8 are few enough for pairs of them to be short keys, which sort in linear time
    kinds, second = int(symbols.max()) + 1, symbols[longer]
    pairs = second.astype(np.uint16 if kinds**2 <= 1 << 16 else np.uint32) * kinds + symbols
    pairs[(symbols == 0) | (second == 0)] = 0
    rows, block = np.arange(len(symbols)), np.zeros(len(symbols), dtype=np.int64)
    for keys, to in [(symbols, longer)] * (width % 2) + [(pairs, longer[longer])] * (width // 2):
        key = keys[rows]
        order = np.argsort(key, kind="stable")[np.count_nonzero(key == 0) :]  # no string goes on over a mark
        new = run_starts(key[order], block[order])
        # what stands alone in its block stays alone, with all longer strings that end in it
        many = _tied(new)
        rows, block = to[rows[order[many]]], np.cumsum(new)[many]
    return places[rows], block


def _later(group: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which places come after the first of their group."""
    order = np.lexsort((starts, ids, group))
    new = run_starts(group[order])
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(group), dtype=bool)
    out[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return out


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``kept`` (binary, the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of maximal removed runs.

    A byte goes when a string of ``width`` bytes (UTF-8) covers it that also starts in a
    document with a smaller ``doc_id``, or earlier in the same one. Matches don't cross
    documents; strings are judged on the input, not on what is left. Shorter texts stay whole, a
    null text is an empty one, and a document without an id comes after all others. Rows that
    repeat a ``doc_id`` don't take bytes from each other at equal places. New columns replace
    columns of the same names.
    """
    n = bucket_count(docs)
    key, starts_, ends_, found = (free_name(docs, c) for c in ("id", "starts", "ends", "anchors"))
    docs = docs.withColumn(key, order_id())

    def anchors(column: pa.Array):
        values, _, _, text, _ = anchored(column, width)
        return values, text

    texts = docs.select(F.col(key).alias("id"), "text")
    repeated = cut_lineage(repeated_values(texts, anchors, first_too=True))
    spans = ["ids", "starts", "ends"]

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values, begin, end, text, digest = anchored(part.column("text"), width)
            mine = listed(values, text, part.column("values"))
            values, begin, end, text, digest = (x[mine] for x in (values, begin, end, text, digest))
            data, offsets = text_bytes(part.column("text"))
            ids, starts = part.column("id").to_numpy()[text], begin - offsets[text]
            later = _later(digest, ids, starts)
            done = deal(mix(ids[later].view(np.uint64)) % np.uint64(n), ids=ids[later], starts=starts[later], ends=(starts + end - begin)[later])
            yield pa.RecordBatch.from_arrays([*done.columns, pa.nulls(done.num_rows, pa.int64()), pa.nulls(done.num_rows, pa.binary())], names)
            order = np.flatnonzero(~later)
            order = order[np.argsort(values[order] % np.uint64(n), kind="stable")]
            flat = data.tobytes()
            one = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1), type=pa.int32()), pa.array(x[order]))
            pieces = pa.array([flat[a:b] for a, b in zip(begin[order].tolist(), end[order].tolist())], type=pa.binary())
            where = pa.array((values[order] % np.uint64(n)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([where, one(ids), one(starts), one(starts + end - begin), pa.array(values[order].view(np.int64)), pieces], names)

    names = ["bucket", *spans, "anchor", "piece"]

    def compare(group: pa.Table) -> pa.Table:
        open_ = group.filter(pc.is_valid(group["anchor"]))
        out = [columns(group.filter(pc.is_null(group["anchor"])), *spans)]
        ids, starts, ends = columns(open_, *spans)
        if len(ids):
            anchor, pieces = open_["anchor"].to_numpy(), open_["piece"].combine_chunks()
            same = pieces.dictionary_encode().indices.to_numpy()
            later = _later(same, ids, starts)
            out.append([ids[later], starts[later], ends[later]])
            # of equal pieces the first stands for all; an anchor with one piece left is settled
            order = np.lexsort((starts, ids, same))
            first = order[run_starts(same[order])]
            _, at, many = np.unique(anchor[first], return_inverse=True, return_counts=True)
            first = first[many[at] > 1]
            # equal strings have the same anchor, so a few anchors at a time find them all in little memory
            first = first[np.argsort(anchor[first], kind="stable")]
            sizes = pc.binary_length(pieces).to_numpy()[first].astype(np.int64) + 1
            run = run_starts(anchor[first])
            part = ((np.cumsum(sizes) - sizes)[run] // MERGED_SYMBOLS)[np.cumsum(run) - 1]
            cuts = np.flatnonzero(run_starts(part))
            for some in np.split(first, cuts[1:]) if len(first) else []:
                texts = pieces.take(pa.array(some)).to_pylist()
                sizes = np.array([len(t) + 1 for t in texts])
                base = np.cumsum(sizes) - sizes
                cuts = [0, *(np.flatnonzero(np.diff(base // SHARD_SYMBOLS)) + 1).tolist(), len(texts)]
                places, string = repeated_intervals([texts[a:b] for a, b in zip(cuts, cuts[1:])], width)
                piece = np.searchsorted(base, places, side="right") - 1
                i, s = ids[some[piece]], starts[some[piece]] + places - base[piece]
                later = _later(string, i, s)
                out.append([i[later], s[later], s[later] + width])
        i, s, e = (np.concatenate(x) for x in zip(*out))
        return pa.Table.from_batches([deal(mix(i.view(np.uint64)) % np.uint64(n), ids=i, starts=s, ends=e)])

    def by_document(group: pa.Table) -> pa.Table:
        i, s, e = columns(group, *spans)
        order = np.lexsort((s, i))
        i, s, e = i[order], s[order], e[order]
        first = np.flatnonzero(run_starts(i))
        lists = pa.array(np.append(first, len(i)), type=pa.int32())
        return pa.table({"id": i[first], "starts": pa.ListArray.from_arrays(lists, pa.array(s)), "ends": pa.ListArray.from_arrays(lists, pa.array(e))})

    arrays = "bucket long, ids array<long>, starts array<long>, ends array<long>"
    pieces = texts.join(repeated, "id").mapInArrow(cut_pieces, arrays + ", anchor long, piece binary")
    gone = pieces.groupBy("bucket").applyInArrow(compare, arrays).groupBy("bucket").applyInArrow(by_document, "id long, starts array<long>, ends array<long>")
    gone = cut_lineage(gone)
    docs = docs.join(gone.select(F.col("id").alias(key), F.col("starts").alias(starts_), F.col("ends").alias(ends_)), key, "left")

    def cut(part: pa.RecordBatch) -> list:
        data, offsets = text_bytes(part.column("text"))
        s, e = (part.column(c) for c in (starts_, ends_))
        text = np.repeat(np.arange(len(s)), pc.fill_null(pc.list_value_length(s), 0).to_numpy())
        s, e = (np.minimum(c.flatten().to_numpy() + offsets[text], offsets[text + 1]) for c in (s, e))
        removed = covered(s, e, len(data))
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        begins = removed.copy()
        begins[1:] &= ~removed[:-1] | edge[1:-1]
        kept = np.concatenate([[0], np.cumsum(~removed)])[offsets].astype(np.int32)
        rest = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~removed])])
        return [rest, np.diff(offsets), per_text(removed, offsets), per_text(begins, offsets)]

    return with_results(docs, "kept binary, n_bytes long, n_removed long, n_spans long", cut).drop(key, starts_, ends_)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
