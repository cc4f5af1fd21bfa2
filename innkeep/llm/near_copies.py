"""Group near copies of texts by a chosen-path search for similar shingle sets.

Each document has a set of five-word shingles and, for each of some hash
functions, the smallest hash of the set.  A tree branches documents by these
selected values: documents that share one share a node.  Small nodes are
compared exhaustively on the full sets, large ones branch again, each by hash
functions of its own.  Two sets of similarity s share a first node with
probability s, so ten independent trees miss a link at 0.75 about once in a
million.  Of the pairs in a large node, at least 8 in 9 stay together somewhere
below it, so however deep the trees are, they miss one link in 50,000 at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.graph import connected_components
from innkeep.llm.shingles import mixed, shingle_lists
from innkeep.llm.tables import numbered, read, scratch, stored

PERCENT = 75
TREES = 10
#: Branches that a document takes below a large node.
BRANCHES = 2
#: Shingles that one comparison holds at most, counting BASE more per document.
LOAD = 4_000_000
BASE = 50
#: Documents that all blocks of a large node have in common.
HUBS = 16


def _least(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of a set for each hash function, given by an odd factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * factors).min(axis=0), out=least)
    return mixed(least)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mixed(np.arange(101, 101 + TREES, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        sizes, sets, values = [], [], []
        for shingles in shingle_lists(batch.column("text")):
            own = np.unique(shingles)
            sizes.append(len(own))
            if not len(own):
                sets.append(None)
                values.append(None)
                continue
            sums = [mixed(own ^ np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)]
            sets.append(np.array(sums).tobytes())
            values.append((_least(own, factors) >> np.uint64(32)).astype(np.int64).tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(values, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "set", "values"])


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several stretches of an array, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def linked_sets(sets: list[np.ndarray]) -> list[list[int]]:
    """Groups of two or more sets of distinct hashes that links connect.

    Walks from set to linked set.  With each set's hashes ordered from rare to
    frequent, two linked sets share one of their first ones: each holds too few
    others to be linked by those alone.  So a set is compared, on the full
    sets, with those that share one of its first hashes and that no walk has
    reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    codes = ranks[codes]
    for a, b in zip(bounds[:-1], bounds[1:]):
        codes[a:b].sort()
    firsts = sizes - (PERCENT * sizes + 99) // 100 + 1
    keys, owners = codes[_spans(bounds[:-1], firsts)], np.repeat(np.arange(len(sets)), firsts)
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    marks, free, groups = np.zeros(len(counts), bool), np.ones(len(sets), bool), []
    starts, listed, left = None, 0, len(sets)
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first], walk, group = False, [first], [first]
        left -= 1
        while walk:
            if starts is None or 2 * left < listed:
                # The lists lose the sets reached, so that a crowd of copies isn't read again for each of them.
                keys, owners = keys[free[owners]], owners[free[owners]]
                starts, listed = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=len(counts)))]), left
            at = walk.pop()
            own = codes[bounds[at]:bounds[at + 1]]
            begins = starts[own[:firsts[at]]]
            met = owners[_spans(begins, starts[own[:firsts[at]] + 1] - begins)]
            met = np.unique(met[free[met]])
            met = met[100 * np.minimum(sizes[met], sizes[at]) >= PERCENT * np.maximum(sizes[met], sizes[at])]
            if not len(met):
                continue
            marks[own] = True
            shared = np.add.reduceat(marks[codes[_spans(bounds[met], sizes[met])]], np.cumsum(sizes[met]) - sizes[met], dtype=np.int64)
            marks[own] = False
            near = met[100 * shared >= PERCENT * (sizes[met] + sizes[at] - shared)].tolist()
            free[near] = False
            left -= len(near)
            walk += near
            group += near
        if len(group) > 1:
            groups.append(group)
    return groups


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each node; the rows of a node follow each other.

    Of what is connected, each row is linked with the smallest one, so that
    different trees find the same links.
    """
    group, rows, sets = None, [], []

    def found() -> pa.RecordBatch:
        groups = [[rows[k] for k in own] for own in linked_sets(sets)] if len(rows) > 1 else []
        links = [(row, min(own)) for own in groups for row in own if row != min(own)]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        for key, row, shingles in zip(batch.column("node").to_pylist(), batch.column("row").to_pylist(),
                                      shingle_lists(batch.column("text"))):
            if key != group:
                yield found()
                group, rows, sets = key, [], []
            rows.append(row)
            sets.append(np.unique(shingles))
    yield found()


def _compared(placed: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """Links among the texts (``node``, ``row``, ``text``) of each node."""
    return keep(placed.repartition("node").sortWithinPartitions("node")
                .select("node", "row", "text").mapInArrow(_links, "a long, b long"))


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that each text goes to by each of its ``seeds``, which stand for hash functions."""
    for batch in batches:
        sizes, nodes = [], []
        for seeds, shingles in zip(batch.column("seeds").to_pylist(), shingle_lists(batch.column("text"))):
            own = np.array(seeds, np.int64).view(np.uint64)
            sizes.append(len(own))
            nodes.append(mixed(_least(shingles, mixed(own) | np.uint64(1)) ^ own).view(np.int64))
        rows, loads = (np.repeat(batch.column(name).to_numpy(), sizes) for name in ("row", "n_shingles"))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(loads, pa.int64()), pa.array(
            np.concatenate(nodes) if nodes else [], pa.int64())], ["row", "n_shingles", "node"])


def _branched(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The nodes below ``node`` that each document goes to.

    Each node has hash functions of its own, so that two documents parted in
    one node may still meet in another.  A node that stands for several
    (``same``) branches as often as all of them.
    """
    seeds = F.transform(F.sequence(F.lit(1).cast("long"), F.col("same") * BRANCHES), lambda k: F.xxhash64("node", k))
    return (members.groupBy("row", "n_shingles").agg(F.flatten(F.collect_list(seeds)).alias("seeds"))
            .join(texts.hint("merge"), "row").select("row", "n_shingles", "seeds", "text")
            .mapInArrow(_children, "row long, n_shingles long, node long"))


def _search(sets: DataFrame, docs: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """Links that connect all sets (``row``, ``n_shingles``, ``values``) linked to each other.

    A large node is cut into blocks that share some documents (hubs), which
    connects a crowd of near copies without comparing all its pairs.  What
    then hangs apart from the node's largest component is compared with all
    blocks, or, if that is much and many documents, branches further with the
    rest of the node.
    ``keep`` stores a table until the search has been used.
    """
    load = F.col("n_shingles") + BASE
    nodes = sets.select("row", "n_shingles", F.explode(F.array(*[
        F.xxhash64(F.lit(t), F.col("values")[t]) for t in range(TREES)])).alias("node"))
    links, texts, swept = None, None, None
    while True:
        # Of nodes with the same members, one is enough to compare them.
        sizes = (nodes.groupBy("node").agg(F.count("row").alias("n"), F.sum(load).alias("load"), F.bit_xor(F.xxhash64("row")).alias("x"),
                                           F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y")).filter("n > 1")
                 .groupBy("n", "load", "x", "y").agg(F.min("node").alias("node"), F.count("node").alias("same")))
        members = keep(nodes.join(sizes.select("node", "n", "same", F.ceil(F.col("load") / LOAD).alias("blocks")), "node"))
        block = F.xxhash64("node", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("row", "node"), "blocks")).otherwise(0))
        large = members.filter("blocks > 1")
        crowded = large.limit(1).count() > 0
        placed, groups = [], []
        if texts is None:
            # Texts move once with all their nodes; later levels read those of large nodes only.
            held = members.groupBy("row").agg(F.collect_set(block).alias("nodes"), (F.max("blocks") > 1).alias("crowded"))
            texts = keep(docs.join(held.hint("merge"), "row"), "crowded")
            placed.append(texts.select(F.explode("nodes").alias("node"), "row", "text"))
            texts = texts.filter("crowded").select("row", "text")
        else:
            groups.append(members.select(block.alias("node"), "row"))
        if crowded:
            hubs = (large.groupBy("node", "blocks").agg(F.min_by("row", F.xxhash64("row", F.lit(0))).alias("h0"), *[
                F.min_by("row", F.xxhash64("row", F.lit(k))).alias(f"h{k}") for k in range(1, HUBS)])
                .select("node", "blocks", F.explode(F.array(*[f"h{k}" for k in range(HUBS)])).alias("row")))
            groups.append(_everywhere(hubs))
        if swept is not None:
            groups.append(swept)
        if groups:
            placed.append(reduce(DataFrame.unionByName, groups).distinct().join(texts.hint("merge"), "row"))
        more = _compared(reduce(DataFrame.unionByName, placed), keep)
        links = more if links is None else links.unionByName(more)
        if not crowded:
            return links
        roots = connected_components(links)
        large = keep(large.join(roots.withColumnRenamed("node", "row"), "row", "left")
                     .withColumn("root", F.coalesce("root", "row")))
        per_root = large.groupBy("node", "root").agg(F.sum(load).alias("load"))
        main = (per_root.groupBy("node").agg(F.max_by("root", F.struct("load", "root")).alias("main"),
                                             (F.sum("load") - F.max("load")).alias("apart")).filter("apart > 0"))
        open_nodes = keep(large.join(main, "node"))
        little = (F.col("apart") <= LOAD) | (F.col("n") <= HUBS)
        few = open_nodes.filter(little)
        swept = keep(few.select(block.alias("node"), "row").unionByName(
            _everywhere(few.filter("root != main").select("node", "blocks", "row"))))
        nodes = keep(_branched(open_nodes.filter(~little), texts))


def _everywhere(rows: DataFrame) -> DataFrame:
    """``rows`` (``node``, ``blocks``, ``row``) in each block of their node."""
    return rows.select("node", "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("k")).select(
        F.xxhash64("node", "k").alias("node"), "row")


def mark_near_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of near copies.

    Texts are linked if their sets of five-word shingles have a similarity of
    0.75 or more; a text with fewer words is one shingle.  ``component_id`` is
    the smallest ``doc_id`` that links lead to.  A null or empty text, or one
    without words, is linked with nothing.  Of each group one row is ``kept``,
    the first by ``doc_id``; rows without an id come last, and repeated rows
    are copies like others.  ``row`` names a column of unique whole numbers to
    carry along; without it rows are numbered here.  Other columns are ignored.
    """
    key = row or "row"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *([row] if row and row != "doc_id" else []))
    docs = docs.withColumn("row", F.col(row).cast("long")) if row else numbered(docs, "row")
    with scratch(docs.sparkSession) as keep:
        signed = keep(docs.select("row", "doc_id", "text").mapInArrow(
            _signatures, "row long, doc_id long, n_shingles long, set binary, values array<long>"))
        first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
        # One row for each different set, with what the search needs of it.
        leads = keep(signed.filter("set is not null").groupBy("set").agg(
            F.min("row").alias("row"), F.min(first).alias("first"), F.first("n_shingles").alias("n_shingles"),
            F.first("values").alias("values")))
        roots = connected_components(_search(leads.select("row", "n_shingles", "values"), docs.select("row", "text"), keep))
        classes = leads.select("set", F.col("row").alias("lead"), "first")
        classes = classes.join(roots.withColumnRenamed("node", "lead"), "lead", "left").withColumn("root", F.coalesce("root", "lead"))
        best = classes.groupBy("root").agg(F.min("first").alias("best"))
        marked = signed.join(classes.join(best, "root").select("set", "best"), "set", "left")
        best = F.coalesce("best", first)
        return stored(marked.select("doc_id", "n_shingles", best["doc_id"].alias("component_id"), (best["row"] == F.col("row")).alias("kept"),
                             *([F.col("row").alias(key)] if row and row != "doc_id" else [])))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its group of near copies and whether it stays."""
    return mark_near_copies(read(spark, data_dir, "documents", "doc_id", "text"), "doc_id")
