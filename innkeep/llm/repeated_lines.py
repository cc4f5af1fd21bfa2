"""Drop lines that many documents repeat, with an index of sorted runs.

The index holds each line key once, in sorted runs on levels.  A new batch is
merge-joined with the runs: keys that no run holds form a new run, the others
go to a short list of repeats.  When a level is full, its runs are merged into
one run of the next level, so a key is rewritten only a few times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.tables import numbered, read, stored

#: Keys of fewer code points are left alone, as are keys in fewer documents.
LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
#: Runs on a level before they are merged.
FANOUT = 3
BATCHES = 4
SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """Hash of a line without outer white space and case, None if it is short."""
    line = line.strip(SPACE).lower()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode()) < LEAST_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, ids, keys = [], [], []
        for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(),
                                     batch.column("text")):
            own = {line_key(line) for line in (text.as_py() or b"").split(b"\n")} - {None}
            rows += [row] * len(own)
            ids += [doc_id] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.binary())],
                                         ["row", "doc_id", "key"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines whose keys are in ``dropped``."""
    for batch in batches:
        sizes, gone, texts = [], [], []
        for text, dropped in zip(batch.column("text"), batch.column("dropped")):
            text = text.as_py() or b""
            lines = kept = text.split(b"\n")
            if dropped.is_valid:
                dropped = set(dropped.as_py())
                kept = [line for line in lines if line_key(line) not in dropped]
                text = b"\n".join(kept)
            sizes.append(len(lines))
            gone.append(len(lines) - len(kept))
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], ["row", "doc_id", "n_lines", "n_dropped", "text"])


class LineIndex:
    """Line keys of all batches so far, with their documents and the last of these."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``key``, ``doc_id``, ``row``, one row per document and key."""
        own = stored(_run(lines.groupBy("key").agg(F.count("row").alias("documents"), F.max(F.struct("doc_id", "row")).alias("last"))))
        if runs := self._runs():
            known = reduce(DataFrame.unionByName, runs).select("key")
            self.repeats.append(stored(own.join(known, "key", "left_semi")))
            own = stored(_run(own.join(known, "key", "left_anti")))
        self.levels[0].append(own)
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(stored(_run(reduce(DataFrame.unionByName, runs))))
                self.levels[level] = []

    def frequent(self, least: int) -> DataFrame:
        """Keys found in ``least`` documents or more, and the ``last`` of these."""
        runs = reduce(DataFrame.unionByName, self._runs())
        if not self.repeats:
            return runs.filter(F.col("documents") >= least)
        again = reduce(DataFrame.unionByName, self.repeats).groupBy("key").agg(
            F.sum("documents").alias("more"), F.max("last").alias("later"))
        return (runs.join(again, "key", "left")
                .select("key", (F.col("documents") + F.coalesce("more", F.lit(0))).alias("documents"),
                        F.greatest("last", "later").alias("last")).filter(F.col("documents") >= least))


def _run(keys: DataFrame) -> DataFrame:
    return keys.repartition("key").sortWithinPartitions("key")


def drop_repeated_lines(docs: DataFrame, row: str | None = None, batches: int = BATCHES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that three or more documents hold.

    Lines are equal without outer white space and with A-Z lower-cased.  The
    document with the largest ``doc_id`` keeps its lines; repeated rows count
    as documents of their own, and rows without an id go before others.  A
    null text is one empty line.  ``row`` names a unique column; without it
    rows are numbered here.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"),
                       *([F.col(row).cast("long").alias("row")] if row else []))
    docs = docs if row else numbered(docs, "row")
    lines = stored(docs.select("row", "doc_id", "text").mapInArrow(_keys, "row long, doc_id long, key binary"))
    index = LineIndex()
    for k in range(batches):
        index.add(lines.filter(F.pmod(F.xxhash64("row"), F.lit(batches)) == k))
    frequent = index.frequent(LEAST_DOCUMENTS)
    dropped = (lines.join(frequent, "key").filter(F.col("last.row") != F.col("row"))
               .groupBy("row").agg(F.collect_list("key").alias("dropped")))
    return docs.join(dropped.hint("merge"), "row", "left").select("row", "doc_id", "text", "dropped").mapInArrow(
        _without, "row long, doc_id long, n_lines long, n_dropped long, text string")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many repeated lines go and a digest of what stays."""
    return drop_repeated_lines(read(spark, data_dir, "documents", "doc_id", "text"), "doc_id").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
