"""Score documents by a small bidirectional language model.

The model predicts each word from the two before and the two after it.  A
document's score is the sum of the log-probabilities of its words, each given
its neighbours on both sides (pseudo-log-likelihood).  Frequent words are
tokens of their own; all others share hashed tokens, and the probability of
such a token is dealt out among its words by how often the corpus has them.

Word counts cover the whole corpus.  Training passes over all documents, with
some positions masked in each pass, and each position in one of them.  Every
task trains a copy on its own documents, and the copies are averaged after each
pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.shingles import word_batches
from innkeep.llm.tables import numbered, read, stored

#: Tokens fall into classes.  The network predicts the class, then the token within it.
CLASSES, MEMBERS = 32, 64
SHARED = 256
FREQUENT = CLASSES * MEMBERS - SHARED
VOCABULARY = FREQUENT + SHARED + 1
EDGE = VOCABULARY - 1
AROUND = (-2, -1, 1, 2)
WIDTH = 32
PASSES = 2
#: One word in so many is masked in a pass; all passes together mask each word once.
MASKED = PASSES
BATCH = 4096
#: Words scored at once.
SCORED = 8192
RATE = 2.0
#: Rows that carry one copy of the model to the averaging tasks.
SLICES = 8


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by ``word``, its hash) occurs in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, words in word_batches(batch.column("text")):
                words, counts = np.unique(words.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tokens(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Token of each word hash; ``frequent`` is sorted."""
    words = words.view(np.int64)
    out = FREQUENT + (words.view(np.uint64) % np.uint64(SHARED)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        out = np.where(frequent[at] == words, at, out)
    return out


def _contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Neighbours of each token; beyond a text's ends stands the edge token."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.full((len(tokens), len(AROUND)), EDGE)
    for k, step in enumerate(AROUND):
        at = np.arange(max(0, -step), len(tokens) - max(0, step))
        same = text[at] == text[at + step]
        out[at[same], k] = tokens[at[same] + step]
    return out


def _chances(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Probabilities of the outputs (rows) for each position (columns)."""
    out = weights.T @ hidden.T
    out -= out.max(axis=0)
    np.exp(out, out=out)
    out /= out.sum(axis=0)
    return out


def _by_class(tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of ``tokens`` by class, and where each class lies in it."""
    classes = tokens % CLASSES
    ends = np.cumsum(np.bincount(classes, minlength=CLASSES)).tolist()
    return np.argsort(classes, kind="stable"), [(k, slice(a, b)) for k, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


class WindowNetwork:
    """Word vectors per place, a hidden layer of their sum, and a softmax in two steps: class, then token."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray | None = None) -> None:
        random = np.random.default_rng(5)
        self.frequent = frequent
        #: Logarithm of all occurrences that share a token, and one of a word not seen so far.
        self.shared = np.zeros(VOCABULARY)
        self.inner = (random.standard_normal((len(AROUND), VOCABULARY, WIDTH)) * 0.1).astype(np.float32)
        self.classes = np.zeros((WIDTH + 1, CLASSES), np.float32)
        self.members = np.zeros((CLASSES, WIDTH + 1, MEMBERS), np.float32)
        if counts is not None:
            # Token t is member t // CLASSES of class t % CLASSES.
            table = counts[:EDGE].reshape(MEMBERS, CLASSES) + 1
            self.classes[-1] = np.log(table.sum(axis=0) / table.sum())
            self.members[:, -1] = np.log(table / table.sum(axis=0)).T
            self.shared[FREQUENT:EDGE] = np.log(counts[FREQUENT:EDGE] + 1)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.inner, self.classes, self.members)])

    def load(self, flat: np.ndarray) -> None:
        for name in ("inner", "classes", "members"):
            old = getattr(self, name)
            setattr(self, name, flat[:old.size].reshape(old.shape).astype(np.float32))
            flat = flat[old.size:]

    def _hidden(self, contexts: np.ndarray) -> np.ndarray:
        total = self.inner[0].take(contexts[:, 0], axis=0)
        for k, table in enumerate(self.inner[1:], 1):
            total += table.take(contexts[:, k], axis=0)
        out = np.ones((len(contexts), WIDTH + 1), np.float32)
        np.tanh(total, out=out[:, :-1])
        return out

    def log_probabilities(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        contexts, out = _contexts(tokens, bounds), np.empty(len(tokens))
        for at in range(0, len(tokens), SCORED):
            order, classes = _by_class(tokens[at:at + SCORED])
            own, hidden = tokens[at:at + SCORED][order], self._hidden(contexts[at:at + SCORED][order])
            found = _chances(self.classes, hidden)[own % CLASSES, np.arange(len(own))]
            for k, rows in classes:
                members = own[rows] // CLASSES
                found[rows] *= _chances(self.members[k], hidden[rows])[members, np.arange(len(members))]
            out[at + order] = np.log(np.maximum(found, np.finfo(np.float32).tiny))
        return out

    def learn(self, tokens: np.ndarray, contexts: np.ndarray) -> None:
        """One step of gradient descent on masked ``tokens``."""
        order, classes = _by_class(tokens)
        tokens, contexts = tokens[order], contexts[order]
        hidden, rate = self._hidden(contexts), np.float32(RATE / len(tokens))
        error = _chances(self.classes, hidden)
        error[tokens % CLASSES, np.arange(len(tokens))] -= 1
        error *= rate
        back = error.T @ self.classes[:-1].T
        self.classes -= (error @ hidden).T
        for k, rows in classes:
            members = tokens[rows] // CLASSES
            error = _chances(self.members[k], hidden[rows])
            error[members, np.arange(len(members))] -= 1
            error *= rate
            back[rows] += error.T @ self.members[k, :-1].T
            self.members[k] -= (error @ hidden[rows]).T
        # Rare words would hardly move at the common rate.
        back *= 8 * (1 - hidden[:, :-1] ** 2)
        for k, table in enumerate(self.inner):
            # Each word's sum is the difference of two running sums.
            order = np.argsort(contexts[:, k].astype(np.uint16), kind="stable")
            near, sums = contexts[order, k], np.cumsum(back[order], axis=0)
            last = np.flatnonzero(np.diff(near, append=-1))
            table[near[last]] -= np.diff(sums[last], axis=0, prepend=np.float32(0))


class CorpusModel(NamedTuple):
    """A network over tokens, and the counts (``word``, ``n``) of all words of its corpus."""

    network: WindowNetwork
    counts: DataFrame


def _trained(batches: Iterator[pa.RecordBatch], model: WindowNetwork, turn: int) -> Iterator[pa.RecordBatch]:
    waiting, seen = [], 0
    for batch in batches:
        for _, _, bounds, words in word_batches(batch.column("text")):
            tokens = _tokens(words, model.frequent)
            masked = np.arange(turn * MASKED // PASSES, len(tokens), MASKED)
            seen += len(masked)
            waiting.append((tokens[masked], _contexts(tokens, bounds)[masked]))
            if sum(len(x) for x, _ in waiting) >= BATCH:
                joined = [np.concatenate(x) for x in zip(*waiting)]
                for at in range(0, len(joined[0]) - BATCH + 1, BATCH):
                    model.learn(*(x[at:at + BATCH] for x in joined))
                waiting = [tuple(x[len(joined[0]) // BATCH * BATCH:] for x in joined)]
    if waiting and len(waiting[0][0]) + sum(len(x) for x, _ in waiting[1:]):
        model.learn(*(np.concatenate(x) for x in zip(*waiting)))
    parts = np.array_split(model.flat(), SLICES)
    yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int64()), pa.array([seen] * SLICES, pa.int64()),
                                      pa.array([x.tobytes() for x in parts], pa.binary())], ["slice", "weight", "part"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple[float, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total, mean = sums.get(row["slice"], (0.0, 0.0))
            sums[row["slice"]] = total + row["weight"], mean + row["weight"] * np.frombuffer(row["part"], np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([
        pa.array(list(sums), pa.int64()), pa.array([(x / max(n, 1)).astype(np.float32).tobytes() for n, x in sums.values()], pa.binary())],
        ["slice", "part"])


def train(docs: DataFrame) -> CorpusModel:
    """A network trained on all texts of ``docs``, with their word counts.

    The driver holds the frequent words and one copy of the model, both of a
    fixed size.
    """
    docs = docs.select(F.col("text").cast("string"))
    counts = stored(word_counts(docs))
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([x["word"] for x in frequent], np.int64))

    def by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _tokens(batch.column("word").to_numpy(), frequent)
            sums = np.bincount(tokens, batch.column("n").to_numpy(), VOCABULARY).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(VOCABULARY)), pa.array(sums)], ["token", "n"])

    totals = np.zeros(VOCABULARY)
    for row in counts.mapInArrow(by_token, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        totals[row["token"]] = row["n"]
    model = WindowNetwork(frequent, totals)
    for turn in range(PASSES):
        copies = docs.mapInArrow(lambda batches, turn=turn: _trained(batches, model, turn), "slice long, weight long, part binary")
        parts = copies.filter("weight > 0").repartition(SLICES, "slice").mapInArrow(_averaged, "slice long, part binary").collect()
        if parts:
            model.load(np.concatenate([np.frombuffer(x["part"], np.float32) for x in sorted(parts, key=lambda x: x["slice"])]))
    return CorpusModel(model, counts)


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """``doc_id``, number of words and pseudo-log-likelihood of each row of ``docs``.

    ``per_word`` is the mean log-probability.  Null, empty and blank texts
    have no words, a sum of 0 and a null mean.  Repeated rows and rows without
    an id are scored like others; other columns are ignored.  A word that the
    corpus lacks counts as one that it has once.
    """
    network = model.network

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, rare, ends = [], [], [], [np.zeros(1, np.int64)]
            for _, _, bounds, words in word_batches(batch.column("text")):
                tokens = _tokens(words, network.frequent)
                running = np.concatenate([[0], np.cumsum(network.log_probabilities(tokens, bounds) - network.shared[tokens])])
                rare.append(words.view(np.int64)[tokens >= FREQUENT])
                ends.append(ends[-1][-1] + np.concatenate([[0], np.cumsum(tokens >= FREQUENT)])[bounds[1:]])
                sizes.append(np.diff(bounds))
                sums.append(running[bounds[1:]] - running[bounds[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.concatenate(x) if x else [], kind) for x, kind in ((sizes, pa.int64()), (sums, pa.float64()))),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(rare) if rare else [], pa.int64()))],
                ["doc_id", "n_words", "log_likelihood", "rare"])

    out = numbered(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, n_words long, log_likelihood double, rare array<long>"), "row")
    # Words that occur once would add the logarithm of 1.
    shares = (out.select("row", F.explode("rare").alias("word")).join(model.counts.filter("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("share")))
    out = out.drop("rare").join(shares, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("share", F.lit(0.0))).alias("log_likelihood"))
    return out.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by a model trained on all of them."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return score_documents(docs, train(docs))
