"""Every pipeline stage on rows with missing ids, repeated rows and clashing columns."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.mark.parametrize("count", [0, 40])
def test_stages_keep_columns_and_one_of_each_copy(spark, tmp_path, count):
    # Made-up rows: each text occurs twice, once without an id.
    text = " ".join(f"plain word number {k} follows" for k in range(20))
    rows = [(k if k % 2 else None, f"{text} {k // 2} " * (1 + k // 2), "en", 1, "x") for k in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_number int, score string")
    spark.createDataFrame([(k, 1, 0) for k in range(count)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "something that no document holds at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        if name == "exact copies":
            assert kept.count() == count // 2 and kept.filter("doc_id is null").count() == 0
        docs = kept
    assert docs.count() <= count // 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (packed.count() > 0) == (count > 0)
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(x.doc_id for x in whole.collect()) == sorted(x.doc_id for x in packed.collect())
