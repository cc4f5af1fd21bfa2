"""Find benchmark passages in documents by fingerprints of item-sized windows.

Each benchmark item gets a window length: what any passage similar enough must
leave intact in one piece.  SimHash fingerprints of such windows are taken all
along the items and, in steps, along the documents.  Cut into blocks, two
fingerprints within the radius agree on at least one block, so an index of
each block finds all of them.  What it finds is compared by the exact
similarity of weighted shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.shingles import shingle_lists
from innkeep.llm.tables import read

SIMILARITY = 0.75
#: Window lengths in shingles; fingerprints are taken every quarter of one.
WINDOWS = (1, 2, 3, 4, 6, 8, 12, 16)
BLOCKS = 4
RADIUS = BLOCKS - 1
#: Text of benchmark items in one index; more items make more indexes.
INDEX_BYTES = 4_000_000
#: Shingles of a document that are fingerprinted at a time.
SLICE = 1 << 15


def window_length(size: int) -> int:
    """Longest window that a passage similar to an item of ``size`` shingles holds intact.

    A word changed inside costs four shingles or more on either side, so a
    similar passage has at most a change in 28 shingles, and may be a quarter
    shorter.
    """
    intact = min(0.75 * size, *((size - 4 * k) / (k + 1) for k in range(size // 28 + 1)))
    return max(w for w in WINDOWS if w == 1 or w + w // 4 <= intact + 1)


def fingerprints(shingles: np.ndarray, steps: dict[int, int]) -> dict[int, np.ndarray]:
    """SimHash of windows of each length, taken every so many shingles.

    A bit is set by majority of the window's shingles.  Sums over windows of
    1, 2, 4... shingles are shared by all lengths.
    """
    sums = {1: np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)}
    for size in (1, 2, 4, 8):
        sums[2 * size] = sums[size][:-size] + sums[size][size:]
    out = {}
    for length, step in steps.items():
        count, total, at = max(0, len(shingles) - length + 1), 0, 0
        for size in (16, 8, 4, 2, 1):
            if length & size:
                total = total + sums[size][at:at + count][::step]
                at += size
        out[length] = np.packbits(total > length // 2, axis=1).view(np.uint64).ravel()
    return out


class BlockIndex:
    """Fingerprints by the value of each block; a lookup misses none within the radius."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.tables = []
        for values in prints.view(np.uint16).reshape(-1, BLOCKS).T:
            order = np.argsort(values, kind="stable")
            self.tables.append((order, np.searchsorted(values[order], np.arange((1 << 16) + 1))))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs (given, indexed) of fingerprints within the radius."""
        pairs = []
        for values, (order, bounds) in zip(prints.view(np.uint16).reshape(-1, BLOCKS).T, self.tables):
            counts = bounds[values.astype(np.int64) + 1] - bounds[values]
            given = np.flatnonzero(counts)
            counts = counts[given]
            ends = np.cumsum(counts)
            steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
            given = np.repeat(given, counts)
            found = order[bounds[values[given]] + steps]
            close = np.bitwise_count(prints[given] ^ self.prints[found]) <= RADIUS
            pairs.append(np.stack([given[close], found[close]]))
        return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))


def passage_similarity(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best weighted similarity of an item and a stretch of ``text``, and its bounds.

    A shingle weighs as often as it occurs.  Stretches that begin and end with
    a shingle of the item are enough, up to the length that can be similar.
    """
    kinds, wanted = np.unique(item, return_counts=True)
    places = np.flatnonzero(np.isin(text, kinds))
    codes, best = np.searchsorted(kinds, text[places]), (0.0, 0, 0)
    for k, start in enumerate(places):
        last = int(np.searchsorted(places, start + len(item) / SIMILARITY, "right"))
        if last - k < SIMILARITY * len(item):
            continue
        own = codes[k:last]
        order = np.argsort(own, kind="stable")
        nth = np.empty(len(own), np.int64)
        nth[order] = np.arange(len(own)) - np.searchsorted(own[order], own[order])
        shared = np.cumsum(nth < wanted[own])
        sizes = places[k:last] - start + 1
        score = shared / (len(item) + sizes - shared)
        at = int(score.argmax())
        best = max(best, (float(score[at]), int(start), int(start + sizes[at])), key=lambda x: (x[0], -x[1]))
    return best


class Benchmark:
    """The items of one index: their shingles, and fingerprints by window length."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids, self.items, by_length = ids, list(shingle_lists(pa.array(texts, pa.string()))), {}
        for k, item in enumerate(self.items):
            if len(item):
                by_length.setdefault(window_length(len(item)), []).append(k)
        self.indexes = {}
        for length, members in by_length.items():
            prints = [fingerprints(self.items[k], {length: 1})[length] for k in members]
            owners = np.repeat(members, [len(p) for p in prints])
            places = np.concatenate([np.arange(len(p)) for p in prints])
            self.indexes[length] = BlockIndex(np.concatenate(prints)), owners, places

    def found(self, texts: list[np.ndarray]) -> list[tuple[int, int, float, int, int]]:
        """Which of ``texts`` (shingles in order) hold a passage like an item.

        The texts are fingerprinted as one; windows across their bounds do not count.
        Gives place of text and item, similarity, and bounds of the best passage.
        """
        bounds, joined = np.cumsum([0, *map(len, texts)]), np.concatenate(texts)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        steps = {length: max(1, length // 4) for length in self.indexes}
        for at in range(0, len(joined), SLICE):
            for length, prints in fingerprints(joined[at:at + SLICE + max(WINDOWS)], steps).items():
                index, owners, places = self.indexes[length]
                given, known = index.near(prints)
                windows = at + given * steps[length]
                own = np.searchsorted(bounds, windows, "right") - 1
                whole = windows + length <= bounds[own + 1]
                starts = (windows - bounds[own] - places[known]) // 16 * 16
                for text, k, start in sorted(set(zip(own[whole].tolist(), owners[known[whole]].tolist(), starts[whole].tolist()))):
                    size = len(self.items[k])
                    low = max(0, start - size // 2)
                    score, a, b = passage_similarity(self.items[k], texts[text][low:max(0, start + 2 * size + 16)])
                    if score >= SIMILARITY and score > best.get((text, k), (0,))[0]:
                        best[text, k] = score, low + a, low + b
        return [(*key, *value) for key, value in sorted(best.items())]


def _grouped(texts: Iterator[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Texts in groups of about SLICE shingles, with the place of the first."""
    first, group, size = 0, [], 0
    for k, text in enumerate(texts):
        group.append(text)
        size += len(text)
        if size >= SLICE:
            yield first, group
            first, group, size = k + 1, [], 0
    if group:
        yield first, group


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, carry: str = "doc_id") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of.

    ``docs`` has ``text`` and the whole number ``carry``, ``benchmark`` has
    ``item_id`` and ``text``; other columns are ignored.  ``similarity`` is at
    least 0.75 on five-word shingles; ``start`` and ``length`` tell the place
    in shingles, that is, in words.  Null, empty or blank texts match nothing;
    an item of fewer than five words matches only a whole text equal to it.
    Repeated rows and items give repeated pairs.  An empty benchmark gives no
    pairs.  Each index is bounded in size; a larger benchmark is taken in
    parts, each against all documents.
    """
    docs = docs.select(F.col(carry).cast("long").alias(carry), F.col("text").cast("string"))
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    parts = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    schema, out = f"{carry} long, item_id long, similarity double, start long, length long", None
    for part in range(parts):
        items = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        known = Benchmark([x["item_id"] for x in items], [x["text"] for x in items])

        def search(batches: Iterator[pa.RecordBatch], known: Benchmark = known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, keys = [], batch.column(carry)
                for first, texts in _grouped(shingle_lists(batch.column("text"))):
                    rows += [(keys[first + text].as_py(), known.ids[k], score, a, b - a)
                             for text, k, score, a, b in known.found(texts)]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)],
                                                 [carry, "item_id", "similarity", "start", "length"])

        found = docs.mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    return out


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_passages(read(spark, data_dir, "documents", "doc_id", "text"),
                              read(spark, data_dir, "benchmark", "item_id", "text"))
