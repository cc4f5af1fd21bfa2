"""Hourly audit activity maintained continuously from the audit log.

The stream reads audit log files in arrival order, drops repeated rows
(rows equal in ``log_id`` are copies) with a watermark of three days, and
keeps per (hour, action, performer) counts in Spark's state store.  Each
micro-batch emits the groups it changed (update mode).  Two tables take them
up: the counts per performer, and from these the hourly counts of the hours
that changed.  A batch writes its changed rows as a new part of each table and
commits both at once, by one row that names the parts to read; of equal keys,
the row of the latest batch counts.  Many parts are merged into one, so that
what a reader has to read follows the number of keys and not of batches.

Progress lives in the checkpoint folder: a restart resumes after the last
committed batch, and a replayed batch finds its own commit and does nothing.
Rows more than three days behind the newest event time seen are dropped as late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep import schemas
from innkeep.functions import expr as E
from innkeep.sources.tables import path_exists

LATE_LIMIT = "3 days"
COMMITS = "commits"
#: The tables that the stream maintains, with their keys.
KEYS = {"actor_counts": ["hour", "action", "user_type", "user_id"], "hourly_counts": ["hour", "action"]}
#: Parts of a table before they are merged into one.
MOST_PARTS = 16


def audit_events(spark: SparkSession, source: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """The audit log as a stream; ``source`` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(schemas.AUDIT_LOGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def actor_counts(events: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    """Entries per (hour window, action, user_type, user_id) of distinct audit rows."""
    timed = (events.withColumn("_event", E.wall_instant("created_at"))
             .withColumn("hour", E.wall_hour("created_at")))
    distinct = timed.withWatermark("_event", late_limit).dropDuplicatesWithinWatermark(["log_id"])
    # The one-hour event-time window lets the state store drop finished hours;
    # it matches the wall-clock hour one to one.
    return (distinct.groupBy(F.window("_event", "1 hour").alias("w"), "hour", "action",
                             "user_type", "user_id")
            .agg(F.count(F.lit(1)).alias("entries"))
            .select("hour", "action", "user_type", "user_id", "entries"))


def _commits(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/{COMMITS}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _current(spark: SparkSession, name: str, parts: list[str]) -> DataFrame:
    """Table ``name`` as its parts make it: of each key, the row of the latest batch."""
    rows, keys = spark.read.parquet(*parts), KEYS[name]
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row")).select(*keys, "_row.*")


def _per_hour(actors: DataFrame) -> DataFrame:
    return actors.groupBy("hour", "action").agg(F.sum("entries").cast("bigint").alias("entries"),
                                                F.count("user_id").alias("actors"))


def start(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
          available_now: bool = True, files_per_batch: int | None = None,
          processing_time: str | None = None):
    """Start the stream; returns the StreamingQuery."""
    out_dir = out_dir.rstrip("/")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        commits = _commits(spark, out_dir)
        last = None if commits is None else commits.orderBy(F.col("batch_id").desc()).first()
        if last is not None and last["batch_id"] >= batch_id:
            return
        parts = {name: [] for name in KEYS} if last is None else dict(last["parts"])
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        folder = f"{out_dir}/batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"

        def add(name: str, rows: DataFrame) -> None:
            rows.select("*", number).write.parquet(f"{folder}/{name}")
            parts[name] = [*parts[name], f"{folder}/{name}"]

        add("actor_counts", df)
        changed = spark.read.parquet(f"{folder}/actor_counts").select("hour", "action").distinct()
        add("hourly_counts", _per_hour(_current(spark, "actor_counts", parts["actor_counts"]).join(changed, ["hour", "action"], "left_semi")))
        for name in KEYS:
            if len(parts[name]) > MOST_PARTS:
                _current(spark, name, parts[name]).write.parquet(f"{folder}/{name}-merged")
                parts[name] = [f"{folder}/{name}-merged"]
        spark.createDataFrame([(batch_id, parts)], "batch_id long, parts map<string,array<string>>").coalesce(1) \
            .write.mode("append").parquet(f"{out_dir}/{COMMITS}")

    writer = (actor_counts(audit_events(spark, source, files_per_batch)).writeStream
              .outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of hourly counts as the newest committed batch left it."""
    commits = _commits(spark, out_dir.rstrip("/"))
    if commits is None:
        raise FileNotFoundError(f"no committed batch under {out_dir}")
    parts = commits.orderBy(F.col("batch_id").desc()).first()["parts"]["hourly_counts"]
    return _current(spark, "hourly_counts", parts).select("hour", "action", "entries", "actors")
