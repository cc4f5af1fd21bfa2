"""Clean a text corpus and order it for training, stage by stage.

Each stage takes ``documents`` as the stage before left them and returns all
their columns.  The last one packs what is left into token sequences.  Null
texts count as empty, repeated rows and rows without an id are judged like any
others, and no documents give an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.decontamination import benchmark_passages
from innkeep.llm.exact_copies import mark_exact_copies
from innkeep.llm.near_copies import mark_near_copies
from innkeep.llm.packing import pack_along_curve
from innkeep.llm.quality import THRESHOLD, fit_quality, held_out, score_quality
from innkeep.llm.tables import free_name, read, stored, told_apart


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read(spark, sf_dir, "labels", "doc_id", F.col("quality").alias("label"))
    trees = fit_quality(docs, labels.filter(~held_out("doc_id")))
    score = free_name(docs, "score")
    return score_quality(docs, trees, score).filter(F.col(score) >= THRESHOLD).drop(score)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    rows, key = told_apart(docs)
    return rows.join(mark_exact_copies(rows, key).filter("not kept").select(key).hint("merge"), key, "left_anti").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    rows, key = told_apart(docs)
    return rows.join(mark_near_copies(rows, key).filter("not kept").select(key).hint("merge"), key, "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows, key = told_apart(docs)
    leaks = benchmark_passages(rows, read(spark, sf_dir, "benchmark", "item_id", "text"), key)
    return rows.join(leaks.select(key).distinct().hint("merge"), key, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences, alike ones next to each other."""
    return pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
