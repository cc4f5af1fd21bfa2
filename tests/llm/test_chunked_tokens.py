"""Chunked encoding against the tokenizers library.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innkeep.llm import chunked_tokens

DRAW = random.Random(2)
SIGNS = ["a", "word", " ", "  ", "'re", "é", "中", "\n", "<|endoftext|>", "12", "!", "　", " x", "\U0001f600"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_joined_chunks_have_the_tokens_of_the_uncut_text(tokenizer, monkeypatch):
    encoder = chunked_tokens.ChunkEncoder(RANKS, {})
    for bits, longest in ((1, 5), (2, 50), (4, 2048)):
        monkeypatch.setattr(chunked_tokens, "BITS", bits)
        monkeypatch.setattr(chunked_tokens, "LONGEST", longest)
        for _ in range(300):
            text = "".join(DRAW.choices(SIGNS, k=DRAW.randint(0, 200)))
            assert b"".join(chunked_tokens.chunks(text.encode())) == text.encode()
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_equal_passages_share_chunks():
    passage = " ".join("".join(DRAW.choices("abcdef", k=5)) for _ in range(2000)).encode()
    a, b = (list(chunked_tokens.chunks(x + passage)) for x in (b"", b"another beginning "))
    assert len(a) > 10 and len(set(a) & set(b)) >= len(a) - 2


def test_long_runs_of_one_sign(tokenizer):
    encoder = chunked_tokens.ChunkEncoder(RANKS, {})
    for sign in " \na":
        assert len(encoder.encode(sign * 1_000_000)) > 0
        for n in range(1000, 1020):
            text = f"x{sign * n}y{sign * n}"
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_of_documents(spark, tokenizer, tmp_path):
    shared = " ".join("".join(DRAW.choices("abcdef", k=5)) for _ in range(800))
    texts = [None, "", " ", "é\U0001f600", *(f"{k} {shared} {k}" for k in range(20)), *["".join(DRAW.choices(SIGNS, k=3000)) for _ in range(5)]]
    rows = [(k, t, "i") for k, t in enumerate(texts)] + [(4, texts[4], "i"), (None, shared, "i"), (None, None, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    assert len(chunked_tokens._shared_chunks(docs.select("doc_id", "text"), RANKS)) > 4
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    wanted = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, chunked_tokens.token_round_trip(spark, str(tmp_path)).collect()))) == sorted(map(str, wanted))
    none = chunked_tokens.encode_documents(docs.limit(0), RANKS)
    assert chunked_tokens.decode_documents(none.withColumn("TEXT", F.lit(1)), RANKS).columns == ["doc_id", "n_tokens", "ids", "text"]
    assert none.count() == 0
