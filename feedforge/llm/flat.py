"""Texts of an Arrow batch as flat byte arrays.

All word rules of this package split at ASCII characters only, so words
can be found in UTF-8 bytes directly. Working on one long byte array per
slice of documents keeps Python's per-word cost away.

Sequences are compared by polynomial (Rabin-Karp) hashes modulo 2^64:
``prefix`` sums ``value * BASE^position``, so ``span_hash`` gets the hash
of any span, whatever its length, from two prefix sums. At 64 bits, two
different sequences out of n collide with a chance of about n^2 / 2^65.
Regular patterns of over a thousand values can cancel out in such a hash
whatever its base, so ``text_hashes`` gives long words and lines another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 2 << 20
#: bytes up to which a polynomial hash tells any regular pattern apart
POLYNOMIAL_BYTES = 128

#: word bytes of the rule "anything but ASCII white space"
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: word bytes of the rule "ASCII letters, digits and everything beyond ASCII"
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: A-Z to a-z, other bytes unchanged
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """The first n powers of ``base``, kept for the worker's next slices."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(1 << max(20, n.bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def prefix(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power("up", BASE, len(values)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the value sequences ``[start, end)``, equal wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power("down", pow(BASE, -1, 1 << 64), len(sums))[starts])


def text_hashes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``[start, end)``, safe to take for the strings themselves.
    ``sums`` are the prefix sums of the bytes' codes."""
    hashes = span_hash(sums, starts, ends)
    long = np.flatnonzero(ends - starts > POLYNOMIAL_BYTES)
    whole = memoryview(np.ascontiguousarray(data))
    digests = [blake2b(whole[a:b], digest_size=8).digest() for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    hashes[long] = np.frombuffer(b"".join(digests), dtype=np.uint64)
    return hashes


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of text;
    a longer text is a run of its own, never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and the offset of each text; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """The words of a run of texts: ``starts`` and ``ends`` in ``data``, and
    ``first``, the index of each text's first word with the total at the end."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        self.raw, self.offsets = text_bytes(column)
        self.data = LOWER[self.raw] if lower else self.raw
        inside = word_bytes[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return text_hashes(self.data, prefix(BYTE_CODES[self.data]), self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Word index and hash of every run of ``width`` words within one text."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(width, len(hashes) + width) <= last)
        return at, span_hash(prefix(hashes), at, at + width)


def covered(at: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the spans ``[at, end)``."""
    return np.cumsum(np.bincount(at, minlength=n + 1)[:n] - np.bincount(ends, minlength=n + 1)[:n]) > 0


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from their bytes end to end and their offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    data = np.append(words.raw, np.uint8(32))
    starts, ends, text = words.starts[keep], words.ends[keep], words.texts()[keep]
    stays = covered(starts, ends, len(data))
    more = ends[:-1][text[1:] == text[:-1]]  # another kept word follows, so a separator stands here
    data[more] = 32
    stays[more] = True
    sizes = np.concatenate([[0], np.cumsum(stays)])
    return strings(data[stays], sizes[words.offsets])


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over ``[first[i], first[i + 1])``."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_results(docs: DataFrame, schema: str, results: Callable[[pa.RecordBatch], list], **options) -> DataFrame:
    """``docs`` with the columns of ``schema`` that ``results`` computes from
    each run of rows. They replace columns of the same names."""
    new = T._parse_datatype_string(schema)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, **options):
            columns = [c if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(results(part), types)]
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + columns, [f.name for f in kept] + new.names)

    return docs.mapInArrow(run, T.StructType([*kept, *new]))


def order_id(id_column: str = "doc_id", text: str = "text"):
    """The id by which "earlier" is judged: the document's own. Documents
    without one come after all others, by a hash of their text."""
    late = F.lit(1 << 62) + F.xxhash64(F.col(text)).bitwiseAND(F.lit((1 << 61) - 1))
    return F.coalesce(F.col(id_column).cast("long"), late)
