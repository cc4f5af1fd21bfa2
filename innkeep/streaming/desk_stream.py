"""The desk-request processor as a stream.

Desk request files are read as a stream in arrival order.  The requests of a
micro-batch are applied in ``seq`` order, whatever their kinds.  The batch
writes the rows that it changed as a new layer over the stored tables, then its
outcomes, and commits both by appending one row to the commit log.  That row
names the base and the layers of every table, so that no batch copies a table
or the audit log.  The next batch starts from the newest committed state.

A restart resumes after the last batch Spark committed in its checkpoint.
A batch that is replayed finds its commit row and does nothing, so no
request is applied twice; what a stopped batch has left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep import schemas
from innkeep.operators.changes import own_frames
from innkeep.operators.desk import apply_requests
from innkeep.sources.layers import APPENDED, read_layers, write_layer
from innkeep.sources.tables import Tables, path_exists, table_path

COMMITS = "commits"
STATE = "state"
OUTCOMES = "outcomes"
#: Bytes of waiting request files that a batch takes, one file at least.
BATCH_BYTES = 256 << 20
#: Layers of a table before it is written anew, so that reading it stays cheap.
MOST_LAYERS = 16


def _commits(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/{COMMITS}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def latest_state(spark: SparkSession, out_dir: str, data_dir: str) -> tuple[Tables, dict[str, list[str]]]:
    """Tables of the newest committed batch (or of ``data_dir``), and the base and layers of each."""
    commits = _commits(spark, out_dir)
    row = None if commits is None else commits.orderBy(F.col("batch_id").desc()).first()
    where = {name: [table_path(data_dir, name)] for name in schemas.STORED} if row is None else dict(row["tables"])
    return Tables(spark, None, {name: read_layers(spark, name, paths) for name, paths in where.items()}), where


def _merged(spark: SparkSession, name: str, paths: list[str], folder: str) -> list[str]:
    """``paths`` with the layers written into one; the base joins in unless the table only grows."""
    path = f"{folder}/{name}-merged.parquet"
    if name in APPENDED:
        read_layers(spark, name, paths[1:]).write.parquet(path)
        return [paths[0], path]
    read_layers(spark, name, paths).write.parquet(path)
    return [path]


def start(spark: SparkSession, source: str, data_dir: str, out_dir: str, checkpoint: str,
          as_of: str, available_now: bool = True, bytes_per_batch: int = BATCH_BYTES):
    """Start the processor over desk request files matching ``source``.

    Files that wait together are applied together: ``seq`` orders their
    requests, while files of the same moment have no order, and the rounds that
    a batch needs hardly depend on its size.
    """
    out_dir = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        commits = _commits(spark, out_dir)
        if commits is not None and commits.filter(F.col("batch_id") == batch_id).limit(1).count():
            return
        # The next batch reads the committed state, never this batch's frames.
        with own_frames(spark):
            base, where = latest_state(spark, out_dir, data_dir)
            result = apply_requests(base.replace(desk_requests=batch), as_of)
            run = f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"
            folder = f"{out_dir}/{STATE}/batch-{run}"
            for name, rows in result.changed.items():
                path = f"{folder}/{name}.parquet"
                write_layer(rows, result.removed.get(name), name, path)
                where[name] = [*where[name], path]
                if len(where[name]) > MOST_LAYERS:
                    where[name] = _merged(spark, name, where[name], folder)
            result.outcomes.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{out_dir}/{OUTCOMES}/run={run}")
            spark.createDataFrame([(batch_id, run, where)], "batch_id long, run string, tables map<string,array<string>>") \
                .coalesce(1).write.mode("append").parquet(f"{out_dir}/{COMMITS}")

    reader = (spark.readStream.schema(schemas.DESK_REQUESTS)
              .option("maxBytesPerTrigger", bytes_per_batch).parquet(source))
    writer = (reader.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcomes of every committed batch."""
    out_dir = out_dir.rstrip("/")
    commits = _commits(spark, out_dir)
    if commits is None:
        raise FileNotFoundError(f"no committed batch under {out_dir}")
    rows = spark.read.parquet(f"{out_dir}/{OUTCOMES}")
    return rows.join(commits.select("run"), "run", "left_semi").select("seq", "kind", "ok", "error_code", "batch_id")
