"""Classify documents by quality with boosted trees over text statistics.

Trees grow on histograms of binned statistics.  All are complete trees of one
depth, kept as flat arrays, so that a batch of documents walks down all of
them with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.tables import read

#: Labelled rows that the trees are fitted on, at most.
SAMPLE = 20_000
THRESHOLD = 0.3
TREES, DEPTH, BINS, RATE = 60, 4, 32, 0.2
#: Smallest weight (summed second derivative) of a leaf, and its damping.
LEAST_WEIGHT, DAMPING = 5.0, 1.0

SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CHUNK = 1 << 22


def text_statistics(text: bytes) -> np.ndarray:
    """Statistics of a text: size, shares of byte classes and signs, word and line shapes."""
    counts, upper_runs, first_upper, words, word_squares, stutter = np.zeros(256), 0, 0, 0, 0.0, 0
    for at in range(0, len(text), CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at)
        counts += np.bincount(data, minlength=256)
        upper = (data >= 65) & (data <= 90)
        upper_runs += int((upper[1:] & upper[:-1]).sum())
        gaps = np.flatnonzero(data <= 32)
        sizes = np.diff(gaps, prepend=-1, append=len(data)) - 1
        words += int((sizes > 0).sum())
        word_squares += float((sizes.astype(float) ** 2).sum())
        in_order = text[at:at + CHUNK].split()
        stutter += sum(map(eq, in_order, in_order[1:]))
        first_upper += int(upper[np.minimum(gaps + 1, len(data) - 1)].sum())
    n, lines = max(1, len(text)), text.split(b"\n")
    sizes = np.fromiter(map(len, lines), float, len(lines))
    shares = [counts[list(group)].sum() / n for group in (
        range(97, 123), range(65, 91), range(48, 58), range(128, 256), (32,), (10,), range(9))]
    letters = n - counts[32] - counts[10]
    return np.array([np.log1p(len(text)), np.log1p(words), letters / max(1, words), word_squares / n, upper_runs / n,
                     first_upper / max(1, words), stutter / max(1, words), np.log1p(len(lines)), sizes.mean(), sizes.std() / (1 + sizes.mean()),
                     len(set(lines)) / len(lines), *shares, *(counts[list(SIGNS)] / n)])


@dataclass
class Trees:
    """Complete trees in flat arrays: inner nodes level by level, then leaves."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1; without both labels every score is their share."""
    share = (y.sum() + 1) / (len(y) + 2)
    total = np.full(len(y), np.log(share / (1 - share)))
    start, inner = float(np.log(share / (1 - share))), (1 << DEPTH) - 1
    n = TREES if 0 < y.sum() < len(y) else 0
    out = Trees(start, np.zeros((n, inner), np.int64), np.full((n, inner), np.inf), np.zeros((n, inner + 1)))
    if not n:
        return out
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    width = x.shape[1]
    places = binned + np.arange(width)[:, None] * BINS
    for features, cuts, leaves in zip(out.features, out.cuts, out.leaves):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, count = (1 << depth) - 1, 1 << depth
            at = ((node - first) * (width * BINS) + places).ravel()
            g, h = (np.bincount(at, np.tile(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(2)
                    for v in (slope, weight))
            gain = (g ** 2 / (h + DAMPING) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + DAMPING)
                    - g[..., -1:] ** 2 / (h[..., -1:] + DAMPING))
            gain[(h < LEAST_WEIGHT) | (h[..., -1:] - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k, (f, b) in enumerate(zip(best // BINS, best % BINS)):
                if gain[k, f, b] > 0:
                    features[first + k], cuts[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > cuts[node])
        node -= inner
        leaves[:] = RATE * np.bincount(node, slope, inner + 1) / (np.bincount(node, weight, inner + 1) + DAMPING)
        total += leaves[node]
    return out


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([text_statistics(text.as_py() or b"") for text in batch.column("text")])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(_statistics(batch)), pa.list_(pa.float64()))],
                                             ["label", "x"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees fitted on labelled documents: ``doc_id`` and ``text``, ``doc_id`` and ``label``.

    Of the labels, SAMPLE rows are taken by the hash of their id; rows without
    an id or with a label other than 0 and 1 are left out, and of documents
    with one id only one counts.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE))
    rows = (docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).select("label", "text").mapInArrow(_sampled, "label int, x array<double>").toPandas())
    rows = rows.iloc[np.lexsort(np.stack([*rows["x"]]).T)] if len(rows) else rows
    return fit_trees(np.stack([*rows["x"]]) if len(rows) else np.zeros((0, 1)), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``, the likelihood of good quality by the whole ``text``.

    All rows and columns stay; a column of that name is replaced.  A null text
    counts as empty, which is scored like any other.
    """
    columns = [c for c in docs.columns if c.lower() != name.lower()]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(columns.index("text")).cast(pa.binary())], ["text"])
            score = trees.scores(_statistics(texts)) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*columns, name])

    schema = docs.select(*columns).schema.add(name, "double")
    return docs.select(*columns).mapInArrow(scored, schema)


def held_out(doc_id: str) -> Column:
    """Whether a row's label is kept for measuring: a fifth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    labels = read(spark, data_dir, "labels", "doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels.filter(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
