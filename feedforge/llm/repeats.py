"""Which hashed values of a document also occur elsewhere in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .buckets import bucket_count, columns, deal, lists_by_owner, run_starts
from .flat import mix, slices

ROWS = "bucket long, settled boolean, values array<long>, owners array<long>"


def _sorted(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both by value, then by owner."""
    if np.any(owners[1:] < owners[:-1]):
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
    order = np.argsort(values, kind="stable")
    return values[order], owners[order]


def repeated_values(docs: DataFrame, values: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], first_too: bool) -> DataFrame:
    """For ``docs(id, text)``, rows ``(id, values array<long>)`` with the
    values of each document that a document with a smaller id has too. With
    ``first_too``, those that occur at least twice anywhere, in every
    document that has them.

    ``values`` gives the hashes of a column of texts and the text of each.
    Repeats within a slice of documents are settled there: only the first
    holder of a value goes on to be compared, so a value that a third of all
    documents share reaches its bucket once a slice.
    """
    n = bucket_count(docs)

    def settled(v: np.ndarray, o: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a value begins, and which owners are known to repeat it."""
        new = run_starts(v)
        first = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        if first_too:
            found = np.diff(np.append(first, len(v)))[run] > 1
        else:
            found = o > o[first][run]
        return new, found & run_starts(v, o)

    def rows(where: np.ndarray, done: bool, v: np.ndarray, o: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(o, kind="stable")  # equal owners side by side take little room in a shuffle
        r = deal(where[order], values=v[order], owners=o[order])
        return r.add_column(1, "settled", pa.array(np.full(r.num_rows, done)))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, text = values(part.column("text"))
            v, o = _sorted(hashes, part.column("id").to_numpy()[text])
            new, found = settled(v, o)
            yield rows(v[new] % np.uint64(n), False, v[new], o[new])
            yield rows(mix(o[found].view(np.uint64)) % np.uint64(n), True, v[found], o[found])

    def compare(group: pa.Table) -> pa.Table:
        done, open_ = (group.filter(m) for m in (group["settled"], pc.invert(group["settled"])))
        v, o = _sorted(*columns(open_, "values", "owners"))
        found = settled(v, o)[1]
        v, o = (np.concatenate(x) for x in zip((v[found], o[found]), columns(done, "values", "owners")))
        return pa.Table.from_batches([rows(mix(o.view(np.uint64)) % np.uint64(n), True, v, o)])

    def by_document(group: pa.Table) -> pa.Table:
        v, o = columns(group, "values", "owners")
        ids, lists = lists_by_owner(o, v)
        return pa.table({"id": ids, "values": lists})

    dealt = docs.select("id", "text").mapInArrow(scatter, ROWS)
    found = dealt.groupBy("bucket").applyInArrow(compare, ROWS)
    return found.groupBy("bucket").applyInArrow(by_document, "id long, values array<long>")


def listed(hashes: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which hashes stand in the list of their own text."""
    lists = lists.fill_null([]) if lists.null_count else lists
    sizes = pc.list_value_length(lists).to_numpy()
    wanted = lists.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(np.arange(1, len(sizes) + 1, dtype=np.uint64), sizes))
    return np.isin(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), wanted)
