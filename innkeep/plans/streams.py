"""Streaming jobs of ``(spark, data_dir)``: each runs its stream over the files
present now (an available-now trigger), with checkpoint and outputs in a new
run folder, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep import AS_OF
from innkeep.session import new_run_dir
from innkeep.streaming import audit_stream, desk_stream


def stream_audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly audit counts maintained by the audit stream."""
    run = new_run_dir(spark, "audit-stream")
    query = audit_stream.start(spark, f"{data_dir.rstrip('/')}/audit_logs[.]parquet",
                               f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return audit_stream.hourly_counts(spark, f"{run}/out")


def stream_desk_requests(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Outcomes of the desk requests applied by the streaming processor."""
    run = new_run_dir(spark, "desk-stream")
    query = desk_stream.start(spark, f"{data_dir.rstrip('/')}/desk_requests[.]parquet", data_dir,
                              f"{run}/out", f"{run}/checkpoint", as_of)
    query.awaitTermination()
    return desk_stream.outcomes(spark, f"{run}/out")
