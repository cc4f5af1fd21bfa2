"""Encode and decode texts by byte-level BPE, reusing the tokens of shared chunks.

A rolling hash of the last bytes decides where a chunk ends, so that equal
passages fall into equal chunks wherever they stand.  Chunks that many
documents share are encoded once for all tasks, the others once in each task
that meets them.  A chunk's tokens hold between its first and its last safe
break; what lies between those of two chunks is encoded anew, so that the whole
has exactly the tokens of the uncut text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.packing import Tokenizer
from innkeep.llm.tables import read

#: Bytes that the rolling hash covers, and how many of its first bits are 0 at a chunk's end.
WINDOW, BITS = 32, 9
#: Bytes of a chunk, at most.
LONGEST = 2048
#: Chunks that all tasks know, at most; rarer ones are encoded where they occur.
SHARED = 16384
#: Chunks that one task remembers, at most.
REMEMBERED = 1 << 14
SEGMENT = 1 << 20
#: Here a token ends whatever comes before and after: a space alone between two other signs.
BREAK = re.compile(rb"(?<=[!-~]) (?=[!-~])")
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def _ends(text: np.ndarray) -> np.ndarray:
    """Where the rolling hash ends a chunk within ``text`` (bytes)."""
    found = []
    for at in range(0, len(text), SEGMENT):
        lead = min(at, WINDOW - 1)
        sums, width = GEAR[text[at - lead:at + SEGMENT]], 1
        while width < WINDOW:
            sums[width:] += sums[:-width] << np.uint32(width)
            width *= 2
        # The first places know too few bytes before them.
        hits = np.flatnonzero(sums[WINDOW - 1:] < 1 << 32 - BITS) + WINDOW
        found.append(hits + at - lead)
    ends = np.concatenate(found) if found else np.empty(0, np.int64)
    ends = ends[ends < len(text)]
    return ends[text[ends] & 0xC0 != 0x80]


def chunks(text: bytes) -> Iterator[bytes]:
    """``text`` cut where its content says so, at whole characters."""
    start = 0
    for end in [*_ends(np.frombuffer(text, np.uint8)).tolist(), len(text)]:
        while end - start > LONGEST:
            cut = start + LONGEST
            while text[cut] & 0xC0 == 0x80:
                cut -= 1
            yield text[start:cut]
            start = cut
        if end > start:
            yield text[start:end]
        start = end


class ChunkEncoder:
    """Encodes texts chunk by chunk; ``shared`` holds what ``encoded`` gives for known chunks."""

    def __init__(self, tokenizer: str, shared: dict[bytes, tuple[int, int, bytes]]) -> None:
        self.tokenizer, self.shared = Tokenizer(tokenizer), shared
        self.own: dict[bytes, tuple[int, int, bytes]] = {}

    def encoded(self, chunk: bytes) -> tuple[int, int, bytes]:
        """First and last break of ``chunk`` and the tokens between them; -1 without a break."""
        first = BREAK.search(chunk)
        if not first:
            return -1, -1, b""
        last = chunk.rfind(b" ", 0, -1)
        while not BREAK.match(chunk, last):
            last = chunk.rfind(b" ", 0, last)
        return first.start(), last, self.tokens(chunk[first.start():last])

    def tokens(self, text: bytes) -> bytes:
        return self.tokenizer.encode(text.decode()).astype("<u4").tobytes() if text else b""

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers."""
        parts, joint = [], []
        for chunk in chunks(text.encode()):
            known = self.shared.get(chunk) or self.own.get(chunk)
            if known is None:
                if len(self.own) >= REMEMBERED:
                    self.own.clear()
                known = self.own[chunk] = self.encoded(chunk)
            first, last, ids = known
            if first < 0:
                joint.append(chunk)
                continue
            parts += self.tokens(b"".join([*joint, chunk[:first]])), ids
            joint = [chunk[last:]]
        return b"".join([*parts, self.tokens(b"".join(joint))])


def _shared_chunks(docs: DataFrame, tokenizer: str) -> dict[bytes, tuple[int, int, bytes]]:
    """Tokens of the chunks that occur most often in ``docs``, each encoded once."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                found = [(xxhash.xxh3_64_intdigest(x), k) for k, text in enumerate(part.column("text"))
                         for x in chunks((text.as_py() or "").encode())]
                hashes, rows = np.array(found, np.uint64).reshape(-1, 2).T
                hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64()),
                    part.column("doc_id").take(pa.array(rows[first].astype(np.int64)))], ["hash", "n", "doc_id"])

    counts = (docs.mapInArrow(counted, "hash long, n long, doc_id long").groupBy("hash")
              .agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")))
    # Of each frequent chunk, only the document with the smallest id sends its text.
    owners = {row["hash"] % (1 << 64): row["doc_id"]
              for row in counts.filter("n > 1").orderBy(F.desc("n"), "hash").limit(SHARED).collect()}

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        holders = pa.array(sorted({x for x in owners.values() if x is not None}), pa.int64())
        for batch in batches:
            ids = batch.column("doc_id")
            found = []
            for k in np.flatnonzero(pa.compute.or_(pa.compute.is_in(ids, holders), ids.is_null()).to_numpy(False)).tolist():
                doc_id = ids[k].as_py()
                for chunk in chunks((batch.column("text")[k].as_py() or "").encode()):
                    own = xxhash.xxh3_64_intdigest(chunk)
                    if own not in sent and own in owners and owners[own] == doc_id:
                        sent.add(own)
                        found.append((own, chunk))
            hashes, texts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(texts, pa.binary())], ["hash", "chunk"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer, {})
        for batch in batches:
            found = [encoder.encoded(x.as_py()) for x in batch.column("chunk")]
            first, last, ids = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                                              pa.array(ids, pa.binary())], ["chunk", "first", "last", "ids"])

    texts = docs.mapInArrow(owned, "hash long, chunk binary").groupBy("hash").agg(F.min("chunk").alias("chunk")).select("chunk")
    found = texts.mapInArrow(encoded, "chunk binary, first int, last int, ids binary").collect()
    return {bytes(row["chunk"]): (row["first"], row["last"], bytes(row["ids"])) for row in found}


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is a rank file.  ``ids`` are little-endian 32-bit numbers, one
    after the other.  A null text counts as empty and has no ids.  Repeated
    rows and rows without an id are encoded like others; other columns are
    ignored.  The chunks that all tasks know take at most SHARED * LONGEST
    bytes, and some times that for their ids.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = _shared_chunks(docs, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer, shared)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                ids = [encoder.encode(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                                  pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.mapInArrow(encoded, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``text``, read back from ``ids``; bytes that are no text become U+FFFD.

    Null ids count as none.  All rows and other columns stay; a column named
    ``text`` is replaced.
    """
    columns = [c for c in encoded.columns if c.lower() != "text"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tokenizer(tokenizer)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                texts = [known.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in part.column(columns.index("ids"))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return encoded.select(*columns).mapInArrow(decoded, encoded.select(*columns).schema.add("text", "string"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = encode_documents(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer)
    return decode_documents(docs, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
