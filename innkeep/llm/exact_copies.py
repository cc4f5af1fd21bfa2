"""Mark exact copies of texts, with frequent texts settled before any shuffle.

A frequent-items sketch (Misra-Gries) finds digests that many rows share.
Their exact counts and winners fit in a small table that every task gets, so
their rows never meet in one task; all other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.tables import read, stored

#: Digests that the sketch may report, and counters it keeps for them.
CANDIDATES = 1000
COUNTERS = 10_000
#: Groups from this size on are settled by the small table.
FREQUENT = 100


def mark_exact_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which row of its text stays.

    Texts are equal when identical; null counts as empty.  The row with the
    largest ``doc_id`` stays, and rows without an id only go before others if
    no row has one.  Rows equal in id and text are copies too: one of them is
    ``kept``.  ``row`` names a unique column to carry along; other columns are
    ignored.  No rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = stored(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                              (F.col(row) if row else F.monotonically_increasing_id()).alias("row")))
    best = F.struct("doc_id", "row")
    candidates = (keys.select(F.expr(f"approx_top_k(text_sha256, {CANDIDATES}, {COUNTERS})").alias("top"))
                  .select(F.explode("top.item").alias("text_sha256")))
    frequent = stored(keys.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256")
                      .agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
                      .filter(F.col("group_size") >= FREQUENT))
    # At most CANDIDATES rows, whatever the number of documents.
    settled = keys.join(F.broadcast(frequent), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = (keys.join(F.broadcast(frequent), "text_sha256", "left_anti")
              .select("*", F.max(best).over(same).alias("best"), F.count(F.lit(1)).over(same).alias("group_size")))
    marked = settled.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"),
        "text_sha256", "row")
    return marked.withColumnRenamed("row", row) if row and row != "doc_id" else marked.drop("row")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return mark_exact_copies(read(spark, data_dir, "documents", "doc_id", "text"))
