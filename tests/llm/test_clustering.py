"""Vector clusters against a plain loop.  All vectors are made up for the tests."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import pytest

from innkeep.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> tuple[list, list]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda x: (sha256(f"3:{'' if x[0] is None else x[0]}".encode()).hexdigest(), x[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    return [(i, nearest(v)[1], min(nearest(v)[0], clustering.MOST)) for i, v in kept], centroids


@pytest.mark.parametrize("spread", [1.0, 1e30])
def test_clusters_equal_a_plain_loop(spark, monkeypatch, spread):
    monkeypatch.setattr(clustering, "BLOCK", 50)
    draw = random.Random(3)
    rows = [(k, [draw.gauss(k % 5, 1) for _ in range(4)], "c") for k in range(400)]
    rows += [(7, [0.5, -0.0, 0.25, -3.0], "c")] * 60 + [(None, [1.0, 1.0, 2.0, -1.0], None)] * 2
    rows += [(900, [spread, -spread, 1.0, 0.0], "c")]
    rows += [(901, None, "c"), (902, [], "c"), (903, [1.0] * 5, "c"), (904, [1.0, None, 1.0, 1.0], "c"),
             (905, [1.0, float("nan"), 1.0, 1.0], "c"), (906, [float("-inf"), 1.0, 1.0, 1.0], "c")]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 8, 5, 4)
    members, centroids = plain_clusters(rows, 8, 5)
    assert found.centroids == centroids
    assert sorted(map(str, map(tuple, found.members.collect()))) == sorted(map(str, members))


def test_few_vectors_and_none(spark):
    few = clustering.cluster_vectors(spark.createDataFrame([(1, [0.1] * 64, ""), (2, [0.2] * 64, "")], SCHEMA))
    assert sorted(row.distance for row in few.members.collect()) == [0, 0] and len(few.centroids) == 2
    none = clustering.cluster_vectors(spark.createDataFrame([(1, None, "")], SCHEMA))
    assert none.members.count() == 0 and none.centroids == [] and none.members.columns == few.members.columns


def test_digests_of_the_query(spark, tmp_path):
    draw = random.Random(8)
    rows = [(k, [draw.random() for _ in range(64)], "") for k in range(30)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = clustering.vector_clusters(spark, str(tmp_path)).toPandas()
    assert len(found) == 30 and (found.inertia == found.distance.sum()).all()
    assert (found.cluster_inertia == found.groupby("cluster").distance.transform("sum")).all()
    centroids = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).centroids
    assert [sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in found.cluster] == found.centroid_sha256.tolist()
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert clustering.vector_clusters(spark, str(tmp_path / "none")).count() == 0
