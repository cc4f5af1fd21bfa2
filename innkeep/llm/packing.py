"""Pack whole documents into token sequences along a space-filling curve.

Each document becomes a hashed vector of its tokens, projected to a few
dimensions.  Documents are ordered by the Hilbert key of that point, so that
alike ones are neighbours, and their tokens fill sequences of a fixed length
one after the other.  Only the last sequence of all is not full.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.tables import read, stored

SEQUENCE = 2048
END_ID = 1
#: Strings that are one token wherever a text holds them; the rank file lacks them.
CONTROL = {"<|endoftext|>": 50256}
DIMENSIONS = 3
BITS = 16
FEATURES = 1024


class Tokenizer:
    """Token ids of texts by a byte-level BPE.

    ``path`` is a rank file (a base64 token and its id per line).  Control
    strings in a text become their own ids.  The split pattern looks ahead
    only to part a run of white space, so texts without such runs take a
    plainer pattern that gives the same tokens in half the time.  It can't
    look ahead over very long runs; these are cut out and encoded by themselves.
    """

    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
    SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    #: A long run of white space, but for its last sign if that goes with what follows.
    LONG_RUN = re.compile(rf"({SPACE}{{1000,}})(?={SPACE}|\Z|{'|'.join(map(re.escape, CONTROL))})")

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.full, self.plain = (
            tiktoken.Encoding("ranks", pat_str=self.WORDS + spaces, mergeable_ranks=ranks, special_tokens=CONTROL)
            for spaces in (r"\s+(?!\S)|\s+", r"\s+"))
        self.run = re.compile(r"\s\s")
        self.dtype = np.dtype("<u2" if max(*ranks.values(), *CONTROL.values()) < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        if not self.run.search(text):
            return np.array(self.plain.encode(text, allowed_special="all"), self.dtype)
        return np.array([i for k, part in enumerate(self.LONG_RUN.split(text))
                         for i in (self.plain if k % 2 else self.full).encode(part, allowed_special="all")], self.dtype)

    def decode(self, ids: np.ndarray) -> str:
        return self.plain.decode(ids.tolist(), errors="replace")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of whole numbers below ``2**bits``) on the Hilbert curve.

    From the coarsest bit down, each step turns or mirrors the cell's finer
    bits into the frame in which the curve passes it; what is left is a Gray
    code of the key.
    """
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        fine = (1 << bit) - 1
        for k in range(len(axes)):
            high = (axes[k] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axes[k]) & fine)
            axes[0] = np.where(high, axes[0] ^ fine, axes[0] ^ swap)
            if k:
                axes[k] = axes[k] ^ swap
    key, ones = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            ones ^= axis >> bit & 1
            key = key << 1 | ones
    return key


def curve_points(counts: np.ndarray) -> np.ndarray:
    """Grid points of hashed token counts: damped, normed and projected at random."""
    vectors = np.log1p(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projection = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))
    scaled = (vectors @ projection + 4) / 8 * (1 << BITS)
    return np.clip(scaled, 0, (1 << BITS) - 1).astype(np.int64)


def _tokenized(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(path)
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            ids = [tokenizer.encode(text.as_py() or "") for text in part.column("text")]
            counts = np.zeros((len(part), FEATURES), np.float32)
            for k, own in enumerate(ids):
                counts[k] = np.bincount(own % FEATURES, minlength=FEATURES)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(hilbert_keys(curve_points(counts), BITS)),
                pa.array([len(x) + 1 for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array([x.dtype.itemsize for x in ids], pa.int32())], ["doc_id", "curve_key", "n_tokens", "ids", "width"])


def _running(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, before = TaskContext.get().partitionId(), 0
    for frame in frames:
        ends = before + frame["n_tokens"].cumsum()
        yield pd.DataFrame({"row": frame["row"], "part": part, "place": ends - frame["n_tokens"], "upto": ends})
        before = int(ends.iloc[-1]) if len(ends) else before


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    for batch in batches:
        pieces: list[tuple] = []
        for row in batch.to_pylist():
            ids = np.append(np.frombuffer(row["ids"], f"<u{row['width']}"), END_ID).astype("<u4")
            at, place = 0, row["place"]
            while at < len(ids):
                own = ids[at:at + length - place % length]
                raw = own.tobytes()
                pieces.append((row["doc_id"], at, len(own), zlib.crc32(raw), len(ids), place // length, place % length, raw))
                at, place = at + len(own), place + len(own)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)] if pieces
                                         else [pa.array([], k) for k in kinds], names)


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents in sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and gives one piece, the end token.  Repeated rows
    and rows without an id are packed like any others; of no rows come no
    pieces.  ``ids`` holds a piece's tokens as little-endian 32-bit numbers.

    The order is laid out on sizes alone: ranges of (key, row) hold equal
    shares even where many documents have one key.  The tokens then shuffle
    once, each document by itself, and join the same way at every size.
    """
    tokens = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _tokenized(batches, tokenizer),
        "doc_id long, curve_key long, n_tokens long, ids binary, width int")
        .withColumn("row", F.monotonically_increasing_id()))
    order = ["curve_key", "row"]
    laid = stored(tokens.select("row", "curve_key", "n_tokens").repartitionByRange(*order)
                  .sortWithinPartitions(*order).mapInPandas(_running, "row long, part int, place long, upto long"))
    sizes = laid.groupBy("part").agg(F.max("upto").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    # One row for each partition of the layout, whatever the number of documents.
    places = laid.join(F.broadcast(before), "part").select("row", (F.col("place") + F.col("before")).alias("place"))
    return tokens.join(places.hint("merge"), "row").select("doc_id", "ids", "width", "place").mapInArrow(
        lambda batches: _cut(batches, length), "doc_id long, start long, length long, ids_crc32 long, "
        "doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a checksum per piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_along_curve(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer).drop("ids")
