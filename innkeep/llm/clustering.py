"""Cluster vectors around centroids by tables of squared differences.

Components become whole numbers, so that few different values occur in each
dimension.  Each round works out the squared difference of every such value to
every centroid once; a vector's distance is then a sum of looked-up numbers.
All arithmetic is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.tables import read, scratch, stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
#: Components are counted in steps of 1 / SCALE.
SCALE = 1024
SEED = "3"
#: Vectors that share their tables.
BLOCK = 4096
#: Squared differences of smaller numbers add up to less than 2**63.
SMALL = 1 << 27
MOST = (1 << 63) - 1


class Clusters(NamedTuple):
    """``vec_id``, ``cluster`` and ``distance`` (squared) of each vector, and the centroids."""

    members: DataFrame
    centroids: list[list[int]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors, some thousand to a row: the values of each dimension, and each vector's places among them."""
    for batch in batches:
        for part in (batch.slice(k, BLOCK) for k in range(0, len(batch), BLOCK)):
            whole = np.floor(part.column("embedding").flatten().to_numpy().astype(float) * SCALE).reshape(len(part), -1)
            values, places = zip(*(np.unique(column, return_inverse=True) for column in whole.T))
            yield pa.RecordBatch.from_arrays([
                pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(values).tobytes()]),
                pa.array([[len(x) for x in values]], pa.list_(pa.int32())),
                pa.array([np.concatenate(places).astype("<u2").tobytes()])], ["ids", "values", "sizes", "places"])


def _exact(values: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Both as 64-bit numbers, or as Python's if squares could exceed those."""
    reach = max(np.abs(values).max(), max(abs(x) for c in centroids for x in c))
    if reach < SMALL:
        return values.astype(np.int64), np.array(centroids, np.int64)
    return np.array([int(x) for x in values], object), np.array(centroids, object)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple]:
    """Ids, components, nearest centroid and squared distance of each block's vectors."""
    for batch in batches:
        for ids, values, sizes, places in zip(*(batch.column(k) for k in range(4))):
            sizes = np.array(sizes.as_py())
            values, centres = _exact(np.frombuffer(values.as_py()), centroids)
            places = np.frombuffer(places.as_py(), "<u2").reshape(len(sizes), -1) + (np.cumsum(sizes) - sizes)[:, None]
            table = (values[:, None] - centres.T[np.repeat(np.arange(len(sizes)), sizes)]) ** 2
            distances = sum(table[column] for column in places)
            nearest = distances.argmin(axis=1)
            yield ids.as_py(), values[places], nearest, distances[np.arange(len(nearest)), nearest]


def _summed(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[pa.RecordBatch]:
    sums, sizes = [[0] * len(centroids[0]) for _ in centroids], [0] * len(centroids)
    for _, components, nearest, _ in _assigned(batches, centroids):
        for k in np.unique(nearest):
            own = nearest == k
            sizes[k] += int(own.sum())
            sums[k] = [a + int(b) for a, b in zip(sums[k], components[:, own].sum(axis=1))]
    yield _sum_rows({k: (n, own) for k, (n, own) in enumerate(zip(sizes, sums)) if n})


def _sum_rows(sums: dict[int, tuple[int, list[int]]]) -> pa.RecordBatch:
    # Sums travel as text, since they may exceed 64 bits.
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([n for n, _ in sums.values()], pa.int64()),
                                       pa.array([[str(x) for x in own] for _, own in sums.values()], pa.list_(pa.string()))],
                                      ["cluster", "n", "sums"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, tuple[int, list[int]]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            n, sums = found.get(row["cluster"], (0, [0] * len(row["sums"])))
            found[row["cluster"]] = n + row["n"], [a + int(b) for a, b in zip(sums, row["sums"])]
    yield _sum_rows(found)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> Clusters:
    """Clusters of ``vectors`` (``vec_id``, ``embedding``) after some rounds of moving the centroids.

    Vectors of another length, and those with a null or non-finite component,
    are left out.  Components are rounded down to steps of 1 / SCALE.  The
    first centroids are the vectors whose ids have the smallest hashes, so with
    fewer vectors there are fewer.  Ties go to the centroid with the smaller
    number; one without vectors stays where it is.  Repeated rows and rows
    without an id count like others, and other columns are ignored.  Distances
    beyond 64 bits compare exactly, but are given as the largest such number.

    The driver holds one sum per centroid; each task adds up its own vectors.
    """
    embedding = F.col("embedding").cast("array<double>")
    kept = vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding")).filter(
        (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x * SCALE) < float("inf"))))
    by_hash = F.sha2(F.concat(F.lit(SEED + ":"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.select(by_hash.alias("hash"), "embedding").orderBy("hash", "embedding").limit(clusters).collect()
    centroids = [[math.floor(SCALE * x) for x in row["embedding"]] for row in first]
    result = "vec_id long, cluster int, distance long"
    if not centroids:
        return Clusters(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(nearest.astype(np.int32)),
                                              pa.array([min(x, MOST) for x in distances.tolist()], pa.int64())], ["vec_id", "cluster", "distance"])

    with scratch(vectors.sparkSession) as keep:
        blocks = keep(kept.mapInArrow(_blocks, "ids array<long>, values binary, sizes array<int>, places binary"))
        for _ in range(rounds):
            sums = blocks.mapInArrow(lambda batches: _summed(batches, centroids), "cluster long, n long, sums array<string>")
            for row in sums.repartition(clusters, "cluster").mapInArrow(_totals, sums.schema).collect():
                centroids[row["cluster"]] = [int(x) // row["n"] for x in row["sums"]]
        return Clusters(stored(blocks.mapInArrow(members, result)), centroids)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, with how tight its cluster and all of them are."""
    found = cluster_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding"))
    sums = found.members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    own = {row["cluster"]: int(row["own"]) for row in sums}
    # One row per centroid.
    facts = spark.createDataFrame(
        [(k, min(own.get(k, 0), MOST), min(sum(own.values()), MOST), sha256(",".join(map(str, c)).encode()).hexdigest())
         for k, c in enumerate(found.centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
