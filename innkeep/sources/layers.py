"""Tables kept as a base and layers of changed rows.

A change job touches few rows of a large table.  It writes those rows alone, as
a layer; readers see the newest version of each row.  After some layers the
table is written anew, so that reading stays cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from innkeep import schemas

#: Tables that only grow: their layers hold new rows, so that no row is looked up.
APPENDED = {"audit_logs"}
REMOVED = "_removed"


def with_changes(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with their keys.

    Rows of ``changed`` that are marked as removed only take theirs away.
    """
    return (table.join(changed.select(key), key, "left_anti").select(*table.columns)
            .unionByName(changed.filter(~F.col(REMOVED)).select(*table.columns)))


def write_layer(changed: DataFrame, removed: DataFrame | None, name: str, path: str) -> None:
    """Write new and changed rows of table ``name``, and the keys of ``removed`` ones."""
    key = schemas.KEYS[name]
    rows = changed.select(*schemas.STORED[name].fieldNames(), F.lit(False).alias(REMOVED))
    if removed is not None:
        rows = rows.unionByName(removed.select(key, F.lit(True).alias(REMOVED)), allowMissingColumns=True)
    rows.write.parquet(path)


def read_layers(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Table ``name`` as its base, the first of ``paths``, and the layers after it make it."""
    schema, key = schemas.STORED[name], schemas.KEYS[name]
    if name in APPENDED:
        return spark.read.schema(schema).parquet(*paths)
    base = spark.read.schema(schema).parquet(paths[0])
    if len(paths) == 1:
        return base
    marked = StructType([*schema.fields, StructField(REMOVED, BooleanType())])
    layers = [spark.read.schema(marked).parquet(path).withColumn("_layer", F.lit(k))
              for k, path in enumerate(paths[1:])]
    changed = reduce(DataFrame.unionByName, layers)
    if len(layers) > 1:
        columns = [c for c in changed.columns if c != key]
        changed = changed.groupBy(key).agg(F.max_by(F.struct(*columns), "_layer").alias("_row")).select(key, "_row.*")
    return with_changes(base, changed, key)
