import hashlib
import math
import random

import numpy as np
import pytest

from txguard.llm.centroid_clustering import VantageTree, cluster_vectors


@pytest.mark.parametrize("points", [1, 2, 3, 8, 60])
def test_nearest_points_equal_a_full_comparison(points):
    pick = np.random.default_rng(points)
    centers = pick.integers(-4, 5, (points, 3))
    centers[points // 2:] = centers[: points - points // 2]  # equal points: the first one counts
    vectors = pick.integers(-6, 7, (700, 3))
    away = ((vectors[:, None] - centers[None]) ** 2).sum(axis=2)
    number, distance = VantageTree(centers).nearest(vectors)
    assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def _expected(rows, clusters, rounds, size):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 2**17 for x in v)]
    lot = lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    points = [v for _, v in sorted(kept, key=lot)[:clusters]]
    away = lambda v, p: sum((a - b) ** 2 for a, b in zip(v, p))
    nearest = lambda v: min((away(v, p), n) for n, p in enumerate(points))
    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(points))]
        points = [[sum(c) // len(vs) for c in zip(*vs)] if vs else p for vs, p in zip(own, points)]
    placed = [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept]
    return sorted(((i, c, d, sum(x for _, k, x in placed if k == c), sum(x for *_, x in placed),
                    hashlib.sha256(",".join(map(str, points[c])).encode()).hexdigest()) for i, c, d in placed), key=str)


@pytest.mark.parametrize("clusters,rounds", [(8, 10), (3, 1), (300, 2)])
def test_clusters_equal_plain_python(spark, clusters, rounds):
    pick = random.Random(clusters)
    rows = [(i, [round(pick.gauss(i % 5, 0.4), 2) for _ in range(4)]) for i in range(120)]
    rows += [(200 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(40)] + [(7, [0.5] * 4), (7, [0.25] * 4), (None, [3.0] * 4)]
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 1.0, 1.0]), (304, [float("nan")] + [1.0] * 3),
             (305, [float("inf")] + [1.0] * 3), (306, [3e38] + [1.0] * 3)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(table, clusters, rounds, dimensions=4).collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows, clusters, rounds, 4)


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
