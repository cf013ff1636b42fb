"""Exact top-k inner-product search with one KD-tree per shard of vectors.

A shard's vectors are stored in the order of its tree: every node is a run
of rows that its median splits, so the tree needs no pointers, only the
bounding boxes of its nodes. A query goes to the nodes whose boxes allow
the highest scores first and leaves out those that can't reach its k-th
best. That k-th best is found in the query's own shard before the query
visits the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

SHARD, LEAF = 8192, 128
TREE = pa.schema([("shard", pa.int64()), ("ids", pa.list_(pa.int64())), ("asks", pa.list_(pa.int64())), ("width", pa.int64()), ("points", pa.binary())])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _nodes(n: int) -> tuple[list[tuple[int, int]], int]:
    """The row ranges of a tree over n rows, and how many of them have children;
    those of node i are 2i+1 and 2i+2."""
    inner = (1 << max(0, -(-n // LEAF) - 1).bit_length()) - 1
    nodes = [(0, n)]
    for i in range(inner):
        a, b = nodes[i]
        nodes += [(a, (a + b) // 2), ((a + b) // 2, b)]
    return nodes, inner


def _tree_order(points: np.ndarray) -> np.ndarray:
    """Rows in the order in which median splits of the widest side leave them."""
    order = np.arange(len(points))
    nodes, inner = _nodes(len(points))
    for a, b in nodes[:inner] if points.shape[1] else []:
        part = points[order[a:b]]
        side = np.argmax(part.max(axis=0) - part.min(axis=0))
        order[a:b] = order[a:b][np.argpartition(part[:, side], (b - a) // 2)]
    return order


class Tree:
    """A shard's points with the bounding box of every node."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.nodes, self.inner = _nodes(len(points))
        self.low = np.array([points[a:b].min(axis=0) for a, b in self.nodes])
        self.high = np.array([points[a:b].max(axis=0) for a, b in self.nodes])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest score that its box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, floor: float, own: int) -> list[tuple]:
        """The k best ``(-score, id)`` with a score of ``floor`` or more; ``own`` is the row to leave out."""
        best: list[tuple] = []
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= floor:
            node = heapq.heappop(queue)[1]
            a, b = self.nodes[node]
            if node < self.inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            scores = self.points[a:b] @ query
            near = np.flatnonzero(scores >= floor)
            best += [(-scores[i], int(self.ids[a + i])) for i in near if a + i != own]
            best = heapq.nsmallest(k, best)
            if len(best) == k:
                floor = -best[-1][0]
        return best


def _exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """As floats where sums of products stay exact, as Python integers otherwise."""
    most = np.prod([max(1.0, float(np.abs(m).max(initial=0))) for m in matrices]) * max(1, matrices[0].shape[1])
    return list(matrices) if most < 2**53 else [np.vectorize(int, otypes=[object])(m) for m in matrices]


def nearest(vectors: DataFrame, is_query: str = "vec_id % 50 = 0", k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``vectors(vec_id, embedding)`` that ``is_query`` selects,
    the ``k`` other rows of the highest score: ``(query_id, rank, vec_id, score)``.

    Components become ``floor(scale * x)``; the score is their inner product. Ties
    go to the smaller ``vec_id``. A null vector or id, or a null or non-finite
    component, keeps a row out. A shorter vector counts as filled up with zeros.
    Rows that repeat a ``vec_id`` are rows of their own, as queries too. Scores
    beyond the range of a long are given as its nearest end.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.expr(is_query).alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n, waiting = TaskContext.get().partitionId(), 0, []

        def tree(table: pa.Table) -> pa.RecordBatch:
            points = np.floor(scale * _matrix(table["embedding"].combine_chunks()))
            order = _tree_order(points)
            asks = table["asks"].fill_null(False).to_numpy()[order]
            ids = table["vec_id"].to_numpy()[order]
            return pa.RecordBatch.from_pylist([{"shard": task << 32 | n, "ids": ids, "asks": np.flatnonzero(asks), "width": points.shape[1], "points": points[order].tobytes()}], TREE)

        for batch in batches:
            waiting.append(batch)
            while sum(len(b) for b in waiting) >= SHARD:
                table = pa.Table.from_batches(waiting)
                yield tree(table[:SHARD])
                waiting, n = table[SHARD:].to_batches(), n + 1
        if sum(len(b) for b in waiting):
            yield tree(pa.Table.from_batches(waiting))

    trees = rows.mapInArrow(plant, "shard long, ids array<long>, asks array<long>, width long, points binary").checkpoint()

    def points(row: dict, prefix: str = "") -> np.ndarray:
        flat = np.frombuffer(row[prefix + "points"])
        return flat.reshape(-1, row[prefix + "width"]) if row[prefix + "width"] else np.zeros((len(row[prefix + "ids"]), 0))

    def ask_at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries of each shard, with the k-th best score that it holds for them."""
        for batch in batches:
            for row in batch.to_pylist():
                if not row["asks"]:
                    continue
                mine, ids = points(row), np.array(row["ids"])
                found = _search(mine, ids, mine[row["asks"]], row["asks"], [float("-inf")] * len(row["asks"]), k)
                floors = [np.nextafter(float(-best[-1][0]), -np.inf) if len(best) == k else float("-inf") for best in found]
                yield pa.RecordBatch.from_pylist([{"q_shard": row["shard"], "q_rows": row["asks"], "q_ids": ids[row["asks"]], "q_width": row["width"], "q_points": mine[row["asks"]].tobytes(), "q_floors": floors}])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                mine, asked = points(row), points(row, "q_")
                own = row["q_rows"] if row["shard"] == row["q_shard"] else [-1] * len(row["q_rows"])
                found = _search(mine, np.array(row["ids"]), asked, own, row["q_floors"], k)
                out = [(row["q_shard"], r, q, v, max(-(2**63), min(2**63 - 1, int(-s)))) for r, q, best in zip(row["q_rows"], row["q_ids"], found) for s, v in best]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*out)] or [pa.array([], type=pa.int64())] * 5, ["q_shard", "q_row", "query_id", "vec_id", "score"])

    queries = trees.mapInArrow(ask_at_home, "q_shard long, q_rows array<long>, q_ids array<long>, q_width long, q_points binary, q_floors array<double>")
    found = trees.drop("asks").crossJoin(queries).mapInArrow(ask, "q_shard long, q_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("q_shard", "q_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: list, floors: list, k: int) -> list[list[tuple]]:
    """Each query's best of one shard."""
    width = min(points.shape[1], queries.shape[1])  # components beyond meet zeros
    points, queries = _exact(points[:, :width], queries[:, :width])
    tree = Tree(points, ids)
    bounds = tree.bounds(queries)
    return [tree.search(q, b, k, f, o) for q, b, f, o in zip(queries, bounds, floors, own)]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all vectors."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
