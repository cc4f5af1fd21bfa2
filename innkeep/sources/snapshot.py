"""Snapshots: validated copies of the stored tables and the outputs of change jobs.

Plain Parquet has no transactions, so a snapshot is a new folder that is
readable only once its manifest exists; the manifest is written last.  A run
never overwrites or removes an earlier folder: a rerun after a stop writes a
fresh folder with the same content and its own manifest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep import schemas
from innkeep.session import new_run_dir
from innkeep.sources.layers import write_layer
from innkeep.sources.tables import SNAPSHOT_MANIFEST, path_exists, table_path

MANIFEST = SNAPSHOT_MANIFEST


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or holds it with another type."""


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare the schema of every file of a table (read from its footer) with the declared one."""
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(lambda file: _check_file(spark, file, declared), files):
            pass


def _check_file(spark: SparkSession, path: str, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def write_manifest(spark: SparkSession, folder: str, rows: list[tuple], deduplicated: bool = False) -> None:
    schema = "table_name string, rows_read long, rows_written long, duplicates_dropped long"
    spark.createDataFrame(rows, schema).withColumn("deduplicated", F.lit(deduplicated)).coalesce(1).write.parquet(f"{folder}/{MANIFEST}")


def ingest_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None
                    ) -> tuple[str, DataFrame]:
    """Read the eight stored tables with their declared schemas, drop exact
    repeats, and write them as one snapshot.  Returns (folder, counts)."""
    folder = (f"{out_root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
              if out_root else new_run_dir(spark, "snapshot"))
    rows = []
    for name, declared in schemas.STORED.items():
        src = table_path(data_dir, name)
        check_schema(spark, src, declared)
        df = spark.read.schema(declared).parquet(src)
        target = f"{folder}/{name}.parquet"
        df.distinct().write.parquet(target)
        read = df.count()
        written = spark.read.parquet(target).count()
        rows.append((name, read, written, read - written))
    write_manifest(spark, folder, rows, deduplicated=True)
    return folder, counts_of(spark.read.parquet(f"{folder}/{MANIFEST}"))


def write_change_set(spark: SparkSession, change_set, label: str) -> str:
    """Write the changed tables or rows, the new audit rows and the outcomes of a change job."""
    folder = new_run_dir(spark, label)
    rows = []
    for name, df in change_set.tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
        rows.append((name, 0, 0, 0))
    for name, df in change_set.changed.items():
        write_layer(df, change_set.removed.get(name), name, f"{folder}/{name}_changed.parquet")
        rows.append((f"{name}_changed", 0, 0, 0))
    for name, df in change_set.reports.items():
        df.write.parquet(f"{folder}/{name}.parquet")
        rows.append((name, 0, 0, 0))
    if change_set.audit is not None:
        change_set.audit.write.parquet(f"{folder}/audit_logs_appended.parquet")
        rows.append(("audit_logs_appended", 0, 0, 0))
    change_set.outcomes.write.parquet(f"{folder}/outcomes.parquet")
    written = spark.read.parquet(f"{folder}/outcomes.parquet")
    rows.append(("outcomes", 0, written.count(), 0))
    write_manifest(spark, folder, rows)
    return folder


def committed(spark: SparkSession, folder: str) -> bool:
    """True when the folder's manifest exists, so all its tables are complete."""
    return path_exists(spark, f"{folder}/{MANIFEST}")


def read_outputs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not committed(spark, folder):
        raise FileNotFoundError(f"{folder} has no manifest")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def snapshot_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_outputs(spark, folder, name) for name in schemas.STORED}


def counts_of(df: DataFrame) -> DataFrame:
    return df.select(F.col("table_name"), "rows_read", "rows_written", "duplicates_dropped")
