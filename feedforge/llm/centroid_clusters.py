"""Exact k-means on integer vectors that rarely looks at most centroids.

Every vector remembers its nearest and second-nearest centroid, an upper bound
for its distance to the first and a lower bound for that to any other. When the
centroids have moved, the bounds move with them; while they stay apart, the
vector keeps its centroid unseen. Otherwise the search starts from the closer
of the two remembered centroids and walks through that one's neighbours in the
order of their distance. A neighbour can only win within a ball that the
second-best distance spans, so the ball shrinks as better ones turn up. Bounds are
floating-point and a little slack; what they let through is compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: components of this size and less have distances that fit a long
LARGEST = 1 << 27
#: covers the rounding of the bounds
SLACK = 1e-9
BOUNDS = "near int, second int, upper double, lower double"


class Centroids:
    """The centroids of one round, each with the others sorted by distance."""

    def __init__(self, places: np.ndarray, moved: np.ndarray | None = None):
        self.places = places
        gaps = np.sqrt(np.array([((places - p) ** 2).sum(axis=1) for p in places], dtype=float)).reshape(len(places), len(places))
        np.fill_diagonal(gaps, -1)  # a centroid comes first among its own neighbours
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.alone = self.gaps[:, 1] / 2 if len(places) > 1 else np.full(1, np.inf)
        self.moved = np.zeros(len(places)) if moved is None else moved
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(len(places))])

    def squared(self, points: np.ndarray, which: np.ndarray) -> np.ndarray:
        apart = points - self.places[which]
        return np.einsum("ij,ij->i", apart, apart)

    def assign(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each point's new ``(near, second, upper, lower)``."""
        upper, lower = upper + self.moved[near], lower - self.others_moved[near]
        open_ = np.flatnonzero(upper * (1 + SLACK) >= np.maximum(lower, self.alone[near]))
        if len(open_) and len(self.places) > 1:
            near, second = near.copy(), second.copy()
            near[open_], second[open_], first, other = self.search(points[open_], near[open_], second[open_])
            upper[open_], lower[open_] = np.sqrt(first), np.sqrt(other)
        return near, second, upper, lower

    def search(self, points: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nearest two centroids of each point and their squared distances; ties
        go to the smaller number. ``a`` and ``b`` are two different ones to start from."""
        da, db = self.squared(points, a), self.squared(points, b)
        swap = (db < da) | (db == da) & (b < a)
        best, next_ = np.where(swap, b, a), np.where(swap, a, b)
        d_best, d_next = np.where(swap, db, da), np.where(swap, da, db)
        start, known, radius = best.copy(), next_.copy(), np.sqrt(d_best)
        rows = np.arange(len(points))
        for j in range(1, len(self.places)):
            rows = rows[self.gaps[start[rows], j] <= (radius[rows] + np.sqrt(d_next[rows])) * (1 + SLACK)]
            c = self.order[start[rows], j]
            fresh = c != known[rows]
            at, c = rows[fresh], c[fresh]
            d = self.squared(points[at], c)
            wins = (d < d_best[at]) | (d == d_best[at]) & (c < best[at])
            places = ~wins & ((d < d_next[at]) | (d == d_next[at]) & (c < next_[at]))
            w, p = at[wins], at[places]
            next_[w], d_next[w], best[w], d_best[w] = best[w], d_best[w], c[wins], d[wins]
            next_[p], d_next[p] = c[places], d[places]
        return best, next_, d_best, d_next


def _matrix(points: pa.Array, width: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """The cluster of each row of ``vectors(vec_id, embedding)`` after ``rounds`` rounds of k-means:
    ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)``.

    Components become ``floor(scale * x)``. The ``k`` vectors of the smallest SHA-256 of
    ``<seed>:<vec_id>`` are the first centroids, or all vectors if they are fewer; new ones
    are the floor of the mean, and a centroid without vectors stays. ``distance`` is squared.
    A null id, another length than ``width`` or a null or non-finite component keeps a row out, and so does
    one beyond ``LARGEST``, whose distances would not fit a long. Repeated rows count each.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    fits = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & F.coalesce(fits, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.transform(scaled, lambda x: F.floor(x)).cast("array<int>").alias("point"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256), "point").limit(k).collect()
    now = Centroids(np.array([r.point for r in first], dtype=np.int64).reshape(-1, width))
    state = rows.select("*", *[F.lit(v).cast(t).alias(n) for n, t, v in (("near", "int", 0), ("second", "int", 1), ("upper", "double", float("inf")), ("lower", "double", 0.0))])

    def step(at: Centroids, frame: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = at.assign(_matrix(batch["point"], width), *[batch[c].to_numpy(zero_copy_only=False) for c in ("near", "second", "upper", "lower")])
                types = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], *[pa.array(c, type=t) for c, t in zip(new, types)]], batch.schema.names)

        return frame.mapInArrow(run, f"vec_id long, point array<int>, {BOUNDS}")

    for _ in range(rounds if first else 0):
        before, state = state, step(now, state).persist(StorageLevel.MEMORY_AND_DISK)
        sums = [F.sum(F.get("point", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(width)]
        places = now.places.copy()
        for r in state.groupBy("near").agg(F.count("*").alias("n"), *sums).collect():
            places[r.near] = [r[f"s{i}"] // r.n for i in range(width)]
        before.unpersist()
        now = Centroids(places, np.sqrt(((places - now.places) ** 2).sum(axis=1).astype(float)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["near"], pa.array(now.squared(_matrix(batch["point"], width), near))], ["vec_id", "cluster", "distance"])

    found = step(now, state).mapInArrow(measure, "vec_id long, cluster int, distance long").checkpoint()
    state.unpersist()
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    table = [(c, d, sum(inertia.values()), now.places[c].tolist()) for c, d in inertia.items()]
    of_cluster = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with a checksum of its centroid."""
    found = clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
