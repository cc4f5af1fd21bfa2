"""Connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import checkpoint_root, remove_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node (``root``) of the component of each linked ``node``.

    ``links`` has two columns of comparable ids.  Each round hangs the
    neighbours of every node on the smallest of them, first the larger ones,
    then the smaller ones, so that components shrink to stars in a number of
    rounds that grows with the logarithm of the longest chain.  Rounds go on
    until the links no longer change.  Every round is written to the shared
    checkpoint folder, which also cuts the lineage, and removed once the next one is there.
    """
    spark, (a, b) = links.sparkSession, links.columns
    folder = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, n = None, 0
    while True:
        path = f"{folder}/{n}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        if n:
            remove_folder(spark, f"{folder}/{n - 1}")
        now = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before, n = now, n + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = (larger.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                  F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u != v").distinct())
