"""Nearest neighbours by inner product, through learned partitions.

The neighbour graph of a sample is cut into parts of like size that keep neighbours
together.  A small classifier learns in which parts a vector's neighbours lie; it deals
every vector to a part, and sends a query to the parts that most probably hold its
neighbours.  There the query is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import store_table

SAMPLE = 8192  # vectors that the partition is learned from, on average
PARTS = 16  # the same for every size, so that a query has as many parts to visit however much they hold
GRAPH_NEIGHBOURS = 20
COVERAGE = 0.97  # probability that a query's parts have together: the share of neighbours to expect
LEAST_COMPARED = 1000
BLOCK, QUERY_BLOCK = 16384, 1024  # vectors and queries that one task compares


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest others of each row."""
    found = []
    for i in range(0, len(x), 128):
        near = x[i : i + 128] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """A part for each row, at most a tenth over the mean size.  Halving along the widest direction
    gives a start; then rows move to where most of their neighbours are, largest gain first."""
    part = np.zeros(len(x), np.int64)
    todo = [(np.arange(len(x)), 0, parts)]
    while todo:
        rows, first, n = todo.pop()
        part[rows] = first
        if n > 1:
            centred = x[rows] - x[rows].mean(axis=0)
            order = rows[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
            half = len(rows) * (n // 2) // n
            todo += [(order[:half], first, n // 2), (order[half:], first + n // 2, n - n // 2)]
    most = int(1.1 * len(x) / parts) + 1
    for _ in range(rounds):
        votes = neighbour_shares(part, graph, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[row]] < most:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


def neighbour_shares(part: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    flat = np.bincount((np.arange(len(part))[:, None] * parts + part[graph]).ravel(), minlength=len(part) * parts)
    return flat.reshape(len(part), parts) / graph.shape[1]


class Router:
    """A classifier with one hidden layer: the probability of each part for a vector."""

    def __init__(self, x: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 60, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.scale = 1 / (np.sqrt((x**2).mean()) + 1e-12)
        self.w = [rng.normal(size=s) / np.sqrt(s[0]) for s in ((x.shape[1] + 1, hidden), (hidden + 1, shares.shape[1]))]
        first, second, t = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                a, h, p = self._layers(x[rows])
                error = (p - shares[rows]) / len(rows)
                back = (error @ self.w[1][:-1].T) * (h[:, :-1] > 0)
                t += 1
                for i, g in enumerate((a.T @ back, h.T @ error)):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g**2
                    self.w[i] -= 0.003 * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one = np.ones((len(x), 1))
        a = np.hstack([x * self.scale, one])
        h = np.hstack([np.maximum(a @ self.w[0], 0), one])
        z = h @ self.w[1]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return a, h, p / p.sum(axis=1, keepdims=True)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self._layers(x)[2]


def fit_router(vectors: DataFrame) -> Router:
    """Learned from about ``SAMPLE`` of ``vectors`` (vec_id, embedding), or all if they are fewer, chosen by
    a hash of the id."""
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(2**32)) < int(2**32 * min(1.0, SAMPLE / max(1, vectors.count())))
    rows = vectors.where(chosen).toArrow().sort_by("vec_id")["embedding"].combine_chunks()
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    parts = min(PARTS, len(x) // 32)
    if parts < 2:
        x = x if len(x) else np.zeros((1, vectors.select(F.size("embedding")).first()[0]))
        return Router(x, np.ones((len(x), 1)), epochs=0)
    graph = neighbour_graph(x, min(GRAPH_NEIGHBOURS, len(x) - 1))
    return Router(x, neighbour_shares(balanced_parts(x, graph, parts), graph, parts))


def _compare(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of ``others`` for each query; ties go to the smaller id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(others):
        q, x = (np.stack(t["embedding"].to_numpy()).astype(np.float64) for t in (queries, others))
        x = np.ascontiguousarray(x.T)
        ids = others["vec_id"].to_numpy()
        for query, vector in zip(queries["query_id"].to_numpy(), q):
            row = np.zeros(len(ids))
            for d, weight in enumerate(vector):  # one order of summation for all, so that equal vectors have equal scores
                row += weight * x[d]
            row[ids == query] = -np.inf
            least = np.partition(row, -k)[-k] if len(ids) > k else -np.inf
            best = np.flatnonzero((row >= least) & (row > -np.inf))
            best = best[np.lexsort((ids[best], -row[best]))][:k]
            out["query_id"] += [query] * len(best)
            out["vec_id"] += list(ids[best])
            out["score"] += list(row[best])
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(embeddings: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k nearest others found for each row of ``embeddings`` (vec_id, embedding) that the condition
    ``is_query`` chooses: query_id, rank (from 1), vec_id, score.

    Null and zero vectors, those with a null or non-finite component, and those shorter or longer
    than most take no part; neither do rows without an id.  Of rows with one id the first counts."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    fit = F.forall("embedding", number) & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(F.coalesce(fit, F.lit(False)))
    length = vectors.agg(F.mode(F.size("embedding"))).first()[0]
    if length is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = store_table(vectors, "vectors")
    router = fit_router(vectors)

    @F.pandas_udf("array<double>")
    def probabilities(x: pd.Series) -> pd.Series:
        return pd.Series(list(router.probabilities(np.stack(x.to_numpy()).astype(np.float64)))) if len(x) else pd.Series([], dtype=object)

    routed = vectors.withColumn("p", probabilities("embedding"))
    dealt = store_table(routed.withColumn("part", (F.array_position("p", F.array_max("p")) - 1).cast("int")), "dealt")
    sizes = dict(dealt.groupBy("part").count().collect())  # one row for each part

    @F.pandas_udf("array<int>")
    def parts_for(p: pd.Series) -> pd.Series:
        def chosen(row: np.ndarray) -> list[int]:
            parts, sure, compared = [], 0.0, 0
            for part in np.argsort(-row, kind="stable"):
                if sure >= COVERAGE and compared >= LEAST_COMPARED:
                    break
                sure += row[part]
                compared += sizes.get(int(part), 0)
                parts.append(int(part))
            return parts

        return p.map(chosen)

    asked = dealt.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding", F.explode(parts_for("p")).alias("part"))
    asked = store_table(asked, "asked")
    queries = dict(asked.groupBy("part").count().collect())
    spark = embeddings.sparkSession
    blocks = F.broadcast(
        spark.createDataFrame([(p, -(-n // BLOCK), max(1, -(-queries.get(p, 0) // QUERY_BLOCK))) for p, n in sizes.items()], "part int, vector_blocks int, query_blocks int")
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt_to = lambda i, n: F.pmod(F.xxhash64(i), F.col(n)).cast("int")
    left = asked.join(blocks, "part").select("*", dealt_to("query_id", "query_blocks").alias("q"), every("vector_blocks").alias("v"))
    right = dealt.join(blocks, "part").select("vec_id", "embedding", "part", dealt_to("vec_id", "vector_blocks").alias("v"), every("query_blocks").alias("q"))
    keys = ["part", "v", "q"]
    found = (
        left.select("query_id", "embedding", *keys).groupBy(*keys).cogroup(right.groupBy(*keys))
        .applyInPandas(lambda a, b: _compare(a, b, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
