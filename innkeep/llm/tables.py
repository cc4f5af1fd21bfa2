"""Reading text tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import checkpoint_root, remove_folder


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def stored(df: DataFrame, *by: str, folder: str | None = None) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read back.

    It is computed once, a lost executor costs no recomputation, and the
    planner knows its size.  ``by`` names columns of few values to partition
    the files by, so that a filter on them reads only its own files.  The table
    lies in ``folder`` if one is given.
    """
    spark = df.sparkSession
    path = f"{folder or checkpoint_root(spark) + '/llm'}/{uuid.uuid4().hex}"
    df.write.partitionBy(*by).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """``stored`` for steps towards a result: their tables are removed at the end.

    The result itself has to be stored before that.
    """
    folder = f"{checkpoint_root(spark)}/llm/{uuid.uuid4().hex}"
    try:
        yield partial(stored, folder=folder)
    finally:
        remove_folder(spark, folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and a column that tells its rows apart: ``doc_id`` if it does.

    Where ids repeat or are missing, the rows are stored with numbers.
    """
    rows, ids = docs.select(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    name = free_name(docs, "row_number")
    return numbered(docs, name), name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a column ``name`` that tells its rows apart, repeated
    rows and rows without an id included."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))
