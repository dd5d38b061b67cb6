"""Clusters of vectors against the same rounds in plain integers."""

from __future__ import annotations

import hashlib
import math
import random

from revlens.llm import clustering

TYPE = "vec_id long, embedding array<float>, cluster int"


def plain(rows, clusters, rounds):
    """Lloyd's rounds over Python's own integers."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in points)
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in points]
        for n in range(len(centroids)):
            if n in own:
                members = [v for (_, v), c in zip(points, own) if c == n]
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in points]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, c, d in found)


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(4)
    middle = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [round(m + rng.gauss(0, 0.5), 2) for m in rng.choice(middle)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)] + [rows[7], (7, rows[8][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 65), (904, [1.0] * 63 + [None]), (905, [float("nan")] * 64), (906, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], TYPE).repartition(5)
    as_read = {(r["vec_id"], tuple(r["embedding"])) for r in table.where("vec_id < 900").collect()}
    single = [(i, next(list(v) for j, v in as_read if j == i and all(abs(a - b) < 1e-6 for a, b in zip(v, w)))) for i, w in rows]
    assert sorted(map(tuple, clustering.cluster_vectors(table).collect())) == plain(single, 8, 10)


def test_few_vectors_and_none(spark):
    one = spark.createDataFrame([(1, [0.5] * 64, 1), (2, [2e9] * 64, 1), (3, None, 1)], TYPE)
    found = {r["vec_id"]: r for r in clustering.cluster_vectors(one).collect()}
    assert len({r["cluster"] for r in found.values()}) == 2 and {r["inertia"] for r in found.values()} == {0}
    empty = clustering.cluster_vectors(one.where("vec_id = 3"))
    assert empty.count() == 0 and empty.columns[:3] == ["vec_id", "cluster", "distance"]
