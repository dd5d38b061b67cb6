"""Clusters of vectors around centroids, with the work divided by dimensions.

Vectors lie in chunks, and each chunk is cut into blocks of columns.  A task that holds a block
needs only its slice of the centroids: it adds up the squared differences of its own
columns.  The blocks of a chunk are summed by key, which gives exact distances and the nearest
centroid; that one number a vector goes back to the blocks, and each slice of the centroids is
updated where its columns are.  Vectors themselves are moved once, before the first round.

Components are whole numbers, so that no result depends on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import store_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
STEPS_IN_ONE = 1024
BLOCK_COLUMNS = 16
_CHUNK_ROWS = 4096
_LARGEST = 2**27 - 1  # 64 squared differences of such numbers fit in 64 bits


def _whole_numbers(embedding: Column) -> Column:
    """The components in steps of 1/1024, rounded down; those out of range become the nearest in it."""
    step = lambda x: F.floor(F.greatest(F.least(x * STEPS_IN_ONE, F.lit(float(_LARGEST))), F.lit(float(-_LARGEST)))).cast("int")
    return F.transform(embedding.cast("array<double>"), step)


def usable_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and whole-number components ``x`` of the rows (vec_id, embedding) that have exactly
    ``dimensions`` components, all of them finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ok = (F.size("embedding") == dimensions) & F.forall("embedding", number)
    return vectors.where(ok).select(F.col("vec_id").cast("long"), _whole_numbers(F.col("embedding")).alias("x"))


def _column_blocks(usable: DataFrame, dimensions: int, width: int) -> DataFrame:
    """One row per chunk and block: ``chunk``, ``block``, its numbers row by row as ``data`` (32 bits
    each) and, with the first block alone, the chunk's ``ids``."""
    names = ["chunk", "block", "data", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                piece = batch.slice(start, _CHUNK_ROWS)
                x = piece.column(1).flatten().to_numpy().reshape(len(piece), dimensions)
                data = [np.ascontiguousarray(x[:, a : a + width]).tobytes() for a in range(0, dimensions, width)]
                ids = [piece.column(0).to_pylist()] + [None] * (len(data) - 1)
                columns = [pa.array([chunk] * len(data)), pa.array(range(len(data)), pa.int32()), pa.array(data), pa.array(ids, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)
                chunk += 1

    return usable.mapInArrow(cut, "chunk long, block int, data binary, ids array<long>")


def _distances(blocks: RDD, centroids: list[np.ndarray]) -> RDD:
    """By chunk: the exact squared distance of each vector to each centroid, summed over the blocks."""

    def partial(item: tuple) -> tuple[int, np.ndarray]:
        (chunk, block), x = item
        return chunk, np.stack([((x - c) ** 2).sum(1) for c in centroids[block]], 1)

    return blocks.map(partial).reduceByKey(np.add)


def _updated(blocks: RDD, nearest: RDD, centroids: list[np.ndarray]) -> list[np.ndarray]:
    """Every slice of the centroids moved to the mean of its vectors, rounded down.  Centroids without
    vectors stay where they are."""

    def sums(item: tuple) -> tuple[int, np.ndarray]:
        (_, block), (x, near) = item
        own = np.zeros((len(centroids[block]), x.shape[1] + 1), np.int64)
        np.add.at(own, near, np.column_stack([x, np.ones(len(x), np.int64)]))
        return block, own

    def move(item: tuple) -> tuple[int, np.ndarray]:
        block, own = item
        return block, np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), centroids[block])

    to_blocks = nearest.flatMap(lambda item: [((item[0], block), item[1]) for block in range(len(centroids))])
    moved = blocks.join(to_blocks, blocks.getNumPartitions()).map(sums).reduceByKey(np.add).map(move).collectAsMap()
    return [moved[block] for block in range(len(centroids))]


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3, dimensions: int = DIMENSIONS, width: int = BLOCK_COLUMNS
) -> DataFrame:
    """The cluster of each row of ``vectors`` (vec_id, embedding): vec_id, ``cluster``, its squared
    ``distance``, the sum of distances over the cluster (``cluster_inertia``) and over all
    (``inertia``), and ``centroid_sha256``, a digest of the final centroid.

    Vectors are taken in steps of 1/1024.  Those of another length, null ones and ones with null or
    non-finite components are left out; components beyond 131,072 count as that.  The first
    centroids are the vectors whose ids have the smallest digests for the ``seed``; fewer vectors than
    ``clusters`` make fewer clusters, and none an empty result.  Ties go to the smaller number.  Rows
    that share an id are separate vectors.

    Only the centroids, ``clusters`` times ``dimensions`` numbers, come to the driver."""
    spark, usable = vectors.sparkSession, usable_vectors(vectors, dimensions)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = np.array([r["x"] for r in usable.orderBy(draw, "x").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = [first[:, a : a + width] for a in range(0, dimensions, width)]

    table = store_table(_column_blocks(usable, dimensions, width), "blocks")
    rows = table.select("chunk", "block", "data").rdd
    as_numbers = lambda r: ((r["chunk"], r["block"]), np.frombuffer(r["data"], np.int32).reshape(-1, centroids[r["block"]].shape[1]).astype(np.int64))
    blocks = rows.map(as_numbers).partitionBy(max(rows.getNumPartitions(), spark.sparkContext.defaultParallelism))
    for _ in range(rounds):
        nearest = _distances(blocks, centroids).mapValues(lambda d: d.argmin(1))
        centroids = _updated(blocks, nearest, centroids)

    last = _distances(blocks, centroids).map(lambda item: (item[0], item[1].argmin(1).tolist(), item[1].min(1).tolist()))
    last = spark.createDataFrame(last, "chunk long, cluster array<int>, distance array<long>")
    zipped = table.where("block = 0").join(last, "chunk").select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")))
    found = store_table(zipped, "clusters")
    # One row per cluster.
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    whole = np.concatenate(centroids, 1).tolist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in whole]
    about = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
