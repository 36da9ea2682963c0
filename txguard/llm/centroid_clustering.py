"""Clusters embedding vectors around centroids, in exact whole numbers.

Vectors are scaled and rounded down to integers once. Each round builds a vantage-point
tree over the centroids, hands it to all tasks and looks up the nearest centroid of
every vector: a vector opens the nodes of the tree in the order of how near they can be
and stops when none can hold a centroid as near as the best one found, equally near ones
included. Distances are exact, so the result is the same on any cluster. Only sums for
each centroid leave the tasks.

Vectors of another length than ``dimensions`` and vectors with a null, non-finite or huge
component (``LARGEST`` or more after scaling: squared distances would outgrow a long) belong
to no cluster and are left out. A null vec_id counts as an empty text where ids are hashed.
Repeated rows are clustered like any others. With fewer vectors than clusters, each starts
one. An empty table gives an empty one.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.sources.workspace import materialize

LARGEST = 1 << 27
#: Vectors that are looked up at once.
_BATCH = 4096
#: Room for rounding in the bounds, which are square roots.
_SLACK = 1e-12


class VantageTree:
    """Finds the nearest of some points, and of equally near ones the first."""

    def __init__(self, points: np.ndarray, leaf: int = 2):
        self.points = points
        self.leaf = leaf
        #: For each node: the points to measure, and (child, least, greatest distance from the first point).
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self._grow(np.arange(len(points)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append((members, []))
        if len(members) > self.leaf:
            away = np.sqrt(_squared(self.points[members[1:]], self.points[members[0]]).astype(float))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            self.nodes[number] = (members[:1], [
                (self._grow(np.sort(members[1:][half])), away[half].min(), away[half].max()) for half in halves])
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the point nearest to each vector."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.points))
        bound = np.full((len(vectors), len(self.nodes)), np.inf)
        bound[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bound[rows].argmin(axis=1)
            near = bound[rows, node] <= np.sqrt(best[rows].astype(float))
            rows, node = rows[near], node[near]
            for one in np.unique(node).tolist():
                at = rows[node == one]
                self._open(one, at, vectors[at], best, number, bound)
        return number, best

    def _open(self, node: int, at: np.ndarray, vectors: np.ndarray, best: np.ndarray, number: np.ndarray,
              bound: np.ndarray) -> None:
        members, children = self.nodes[node]
        for point in members.tolist():
            away = _squared(vectors, self.points[point])
            nearer = (away < best[at]) | (away == best[at]) & (point < number[at])
            best[at[nearer]], number[at[nearer]] = away[nearer], point
        if children:
            root = np.sqrt(away.astype(float))
            for child, least, greatest in children:
                gap = np.maximum(root - greatest, least - root) - _SLACK * (root + greatest)
                bound[at, child] = np.maximum(gap, bound[at, node])
        bound[at, node] = np.inf


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH):
            part = batch.slice(start, _BATCH)
            yield part, part["vector"].flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)


def _whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``vector``, its integers, of each row that can be clustered."""
    scaled = F.transform("embedding", lambda x: F.lit(float(scale)) * x.cast("double"))
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & fits).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def _sums(rows: DataFrame, tree: VantageTree) -> list:
    """cluster, component, n and total for all vectors nearest to each centroid."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        count = np.zeros(len(tree.points), dtype=np.int64)
        total = np.zeros_like(tree.points)
        for _, matrix in _matrices(batches):
            number, _ = tree.nearest(matrix)
            count += np.bincount(number, minlength=len(count))
            np.add.at(total, number, matrix)
        some = np.flatnonzero(count)
        width = total.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(some, width)), pa.array(np.tile(np.arange(width), len(some))),
             pa.array(np.repeat(count[some], width)), pa.array(total[some].ravel())],
            names=["cluster", "component", "n", "total"])

    parts = rows.select("vector").mapInArrow(add, "cluster long, component long, n long, total long")
    return parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()


def _assigned(rows: DataFrame, tree: VantageTree) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches):
            number, away = shared.value.nearest(matrix)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(number.astype(np.int32)), pa.array(away)],
                                             names=["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64,
                    scale: int = 1024) -> DataFrame:
    """A row for each clustered row of ``vectors`` (vec_id, embedding): vec_id, cluster, distance (squared),
    cluster_inertia and inertia, the distances summed over the cluster and over all, and centroid_sha256.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first; vectors
    of one id follow by their components. A centroid moves to the mean of its vectors, rounded
    down. One that has none stays.
    """
    rows = materialize(_whole_numbers(vectors, dimensions, scale))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(lot, "vector").limit(clusters).collect()
    points = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if len(points) else 0):
        moved = points.copy()
        for r in _sums(rows, VantageTree(points)):
            moved[r["cluster"], r["component"]] = r["total"] // r["n"]
        if (moved == points).all():
            break  # every further round would find the same
        points = moved
    placed = materialize(_assigned(rows, VantageTree(points)))
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    whole = sum(r["cluster_inertia"] for r in inertia)
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    figures = vectors.sparkSession.createDataFrame(
        [(r["cluster"], r["cluster_inertia"], whole, digest[r["cluster"]]) for r in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
