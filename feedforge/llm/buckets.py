"""Hashed values of documents, dealt out to buckets for comparison.

Comparing every window of a corpus needs each window's hash to meet its
equals. One row a window would cost more in row overhead than the hash
itself, so a row here holds, as array columns, all values of one slice
of documents that fall into one bucket. Spark shuffles and groups these
rows; ``columns`` gives a group back as flat arrays.

Buckets are as many as the text needs for groups of about
``BUCKET_BYTES`` of text. Callers reduce repeats inside a slice first,
so a frequent value comes to its bucket once a slice at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 64


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """How many buckets the values of all texts need."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_BUCKETS, -(-total // BUCKET_BYTES))


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Whether each place begins a new run of equal values."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for c in sorted_columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _short(bucket: np.ndarray) -> np.ndarray:
    """The bucket numbers in as few bytes as they need: short keys sort in linear time."""
    return bucket.astype(np.uint16 if bucket.max(initial=0) < 1 << 16 else np.int64)


def deal(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that occurs, its values as lists."""
    bucket = _short(bucket)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(run_starts(bucket))
    offsets = pa.array(np.append(starts, len(bucket)), type=pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order].view(np.int64) if c.dtype == np.uint64 else c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int64)), *lists], ["bucket", *columns])


def deal_owned(bucket: np.ndarray, owners: np.ndarray, values: dict[str, np.ndarray], **about: np.ndarray) -> pa.RecordBatch:
    """Like ``deal`` for ``values`` that belong to ``owners``, equal owners side by side. An owner and
    what is said ``about`` it stand once for its values in a bucket, whose number is in ``lengths``."""
    bucket = _short(bucket)
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(run_starts(bucket[order], owners[order]))
    lengths = np.diff(np.append(first, len(order))).astype(np.int32)
    first = order[first]
    told = deal(bucket[first], owners=owners[first], lengths=lengths, **{k: c[first] for k, c in about.items()})
    dealt = deal(bucket, **values)
    return pa.RecordBatch.from_arrays([*dealt.columns, *told.columns[1:]], [*dealt.schema.names, *told.schema.names[1:]])


def owned(table: pa.Table, values: tuple[str, ...], about: tuple[str, ...]) -> list[np.ndarray]:
    """The values of rows from ``deal_owned``, the owner of each, and what is said about it."""
    lengths, *told = columns(table, "lengths", "owners", *about)
    return [*columns(table, *values), *(np.repeat(c, lengths) for c in told)]


def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of a group's rows, end to end."""
    return [np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(n).chunks] or [np.zeros(0, dtype=np.int64)]) for n in names]


def lists_by_owner(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Each owner once, with the list of its values."""
    order = np.argsort(owners, kind="stable")
    owners = owners[order]
    starts = np.flatnonzero(run_starts(owners))
    return owners[starts], pa.ListArray.from_arrays(pa.array(np.append(starts, len(owners)), type=pa.int32()), pa.array(values[order]))
