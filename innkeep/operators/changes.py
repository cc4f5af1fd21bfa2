"""Building blocks of the change jobs: change sets, new ids, audit rows and
the ordered-flip resolver.

A change job takes a request table ordered by ``seq`` and must give the
result of applying the requests one at a time.  The jobs here never fold
requests in a single task: each state machine is monotone (a booking only
moves forward, a payment is never undone), so the outcome of a request is
decided by a few per-key milestones -- the first request that can succeed
on a target, the first group-wide request of a group -- which are plain
grouped minimums and joins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep import schemas
from innkeep.functions import expr as E
from innkeep.session import checkpoint_root, remove_folder
from innkeep.sources.tables import Tables


@dataclass(frozen=True)
class ChangeSet:
    """Result of a change job.

    ``outcomes`` has one row per request (``seq``, ``ok``, ``error_code`` and
    result columns); ``tables`` holds the full new version of every table the
    job changed; ``audit`` holds the new audit rows, if the job audits.  Jobs
    that touch few rows of large tables give only new and changed rows in
    ``changed``, and the keys of removed ones in ``removed``.  ``reports`` are
    further tables for people to look at.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    audit: DataFrame | None = None
    changed: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def keep_keys(big: DataFrame, keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``big`` whose key appears in ``keys``."""
    ks = keys.select(*key_cols).dropna().distinct()
    return big.join(ks, key_cols, "left_semi")


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that shuffles it: a broadcast would pass it
    through the driver, again in each round of a job."""
    return df.hint("merge")


# Folders written by ``materialize`` for the job that runs in this context.
_FRAMES: ContextVar[list[str] | None] = ContextVar("frames", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that feeds several outputs to the shared checkpoint folder
    and read it back: it is computed once, its lineage is cut, a lost executor
    costs no recomputation, and the planner sees its real size."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/innkeep-frames/{uuid.uuid4().hex}"
    frames = _FRAMES.get()
    if frames is not None:
        frames.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def own_frames(spark: SparkSession) -> Iterator[None]:
    """Remove the frames that a job materializes inside, and no other job's, once it ends."""
    frames: list[str] = []
    token = _FRAMES.set(frames)
    try:
        yield
    finally:
        _FRAMES.reset(token)
        for path in frames:
            remove_folder(spark, path)


def positions(df: DataFrame, order_cols: list[str], name: str = "_pos") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without a one-partition window.

    Rows are range-partitioned on the order, each task numbers its own rows,
    and per-task counts (one row per partition) give the offsets.
    """
    parts = materialize(df.repartitionByRange(*order_cols)
                        .withColumn("_pid", F.spark_partition_id()))
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order_cols)
    return (parts.withColumn("_rn", F.row_number().over(inside))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_off"))


def max_id(existing: DataFrame, id_col: str) -> int:
    """Largest ``id_col`` of a table (0 when empty): a one-column scan with a
    partial maximum per task, returning a single number."""
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def with_new_ids(rows: DataFrame, existing: DataFrame, id_col: str, order_cols: list[str]
                 ) -> DataFrame:
    """Give ``rows`` ids above every id of ``existing``, increasing in order."""
    base = max_id(existing, id_col)
    ranked = positions(rows, order_cols)
    return (ranked.withColumn(id_col, (F.lit(base) + F.col("_pos")).cast("bigint"))
            .drop("_pos"))


def actor_user_type(role: Column) -> Column:
    return F.when(role == E.CUSTOMER_ROLE, F.lit("customer")).otherwise(F.lit("employee"))


def audit_rows(t: Tables, rows: DataFrame, action, target_table: str, target_id: str,
               old_value: Column, new_value: Column, as_of: str,
               order_cols: list[str] | None = None) -> DataFrame:
    """New audit_logs rows for ``rows`` (which carry actor_id, actor_role, ip_address).

    Log ids continue after the largest stored log id, in ``order_cols`` order.
    """
    act = action if isinstance(action, Column) else F.lit(action)
    base = rows.select(
        F.col("actor_id").cast("bigint").alias("user_id"),
        actor_user_type(F.col("actor_role")).alias("user_type"),
        act.alias("action"), F.lit(target_table).alias("target_table"),
        F.col(target_id).cast("bigint").alias("target_id"),
        old_value.alias("old_value"), new_value.alias("new_value"),
        F.col("ip_address").alias("ip_address"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols or ["seq"])])
    order = [f"_o{i}" for i in range(len(order_cols or ["seq"]))]
    out = with_new_ids(base, t.audit_logs, "log_id", order)
    return out.select(*[f.name for f in schemas.AUDIT_LOGS.fields])


def union_audit(*parts: DataFrame | None) -> DataFrame | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_flips(req: DataFrame, units: DataFrame, unit: str, group: str | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Resolve requests that move a target out of its start state, in seq order.

    ``req``: ``seq``, ``unit`` (the target), ``eligible`` (found and every
    check that does not depend on the target's state passes) and, when
    ``group`` is given, the target's ``group`` and a boolean ``flag`` asking
    to move the whole group.  ``units``: every target a group request may
    move, with ``unit``, ``group`` and ``orig_ok`` (it starts in the state the
    requests need).

    A target leaves its start state at the first eligible request on it, or
    at the first successful group request of its group, whichever comes
    first; the first successful group request is the first flagged request
    that is also the first eligible request on its own target.  Returns
    ``(requests with state_ok and success, units with flip_seq)``, where
    ``flip_seq`` is the request that moved the unit (NULL if none).
    """
    first_ok = (req.filter(F.col("eligible")).groupBy(unit)
                .agg(F.min("seq").alias("_first_ok")))
    r = (req.join(units.select(unit, F.col("orig_ok").alias("_orig_ok")), unit, "left")
         .join(first_ok, unit, "left"))
    seq = F.col("seq")
    if group is not None:
        star = (r.filter(F.coalesce(F.col("flag"), F.lit(False)) & F.col(group).isNotNull()
                         & F.col("eligible") & F.coalesce(F.col("_orig_ok"), F.lit(False))
                         & (seq == F.col("_first_ok")))
                .groupBy(group).agg(F.min("seq").alias("_g_star")))
        r = r.join(star, group, "left")
    else:
        star = None
        r = r.withColumn("_g_star", F.lit(None).cast("bigint"))
    state_ok = (F.coalesce(F.col("_orig_ok"), F.lit(False))
                & (F.col("_first_ok").isNull() | (seq <= F.col("_first_ok")))
                & (F.col("_g_star").isNull() | (seq <= F.col("_g_star"))))
    r = (r.withColumn("state_ok", state_ok)
         .withColumn("success", F.col("eligible") & F.col("state_ok"))
         .drop("_orig_ok", "_first_ok", "_g_star"))

    u = units.join(first_ok, unit, "left")
    if star is not None:
        u = u.join(star, group, "left")
    else:
        u = u.withColumn("_g_star", F.lit(None).cast("bigint"))
    indiv = (F.col("orig_ok") & F.col("_first_ok").isNotNull()
             & (F.col("_g_star").isNull() | (F.col("_first_ok") <= F.col("_g_star"))))
    grp = F.col("orig_ok") & F.col("_g_star").isNotNull()
    u = (u.withColumn("flip_seq", F.when(indiv, F.col("_first_ok"))
                      .when(grp, F.col("_g_star")).otherwise(F.lit(None).cast("bigint")))
         .drop("_first_ok", "_g_star"))
    return r, u


def replace_rows(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of ``changed`` (same columns) replacing those of its keys."""
    cols = table.columns
    return (table.join(changed.select(key), key, "left_anti").select(*cols)
            .unionByName(changed.select(*cols)))


def update_columns(table: DataFrame, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Set ``cols`` of the rows of ``table`` whose ``key`` appears in ``updates``."""
    renamed = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols],
                             F.lit(True).alias("_hit"))
    j = table.join(renamed, key, "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in cols else F.col(c) for c in table.columns]
    return j.select(*out)


def neighbour(df: DataFrame, key: str, order_cols: list[str], bucket: Column,
              values: list[str], direction: str, prefix: str) -> DataFrame:
    """Add the ``values`` of the previous (``lag``) or next (``lead``) row of the
    same ``key`` in ``order_cols`` order, as ``prefix + value`` columns.

    A plain window per key would sort a busy key in one task.  Here the window
    runs inside (key, bucket), where ``bucket`` grows with the order (a month,
    a range of seq); the neighbour across a bucket edge comes from a small
    table holding the first and last row of every (key, bucket).
    """
    d = df.withColumn("_b", bucket)
    inside = Window.partitionBy(key, "_b").orderBy(*order_cols)
    step = F.lag if direction == "lag" else F.lead
    for v in values:
        d = d.withColumn(f"_in_{v}", step(v).over(inside))
    d = d.withColumn("_edge", step(F.lit(1)).over(inside).isNull())
    order = F.struct(*order_cols)
    packed = F.struct(*values)
    ends = d.groupBy(key, "_b").agg(F.min_by(packed, order).alias("_first"),
                                    F.max_by(packed, order).alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    if direction == "lag":
        ends = ends.select(key, "_b", F.lag("_last").over(across).alias("_cross"))
    else:
        ends = ends.select(key, "_b", F.lead("_first").over(across).alias("_cross"))
    d = d.join(ends, [key, "_b"])
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_edge"), F.col(f"_cross.{v}"))
                         .otherwise(F.col(f"_in_{v}")))
    return d.drop("_b", "_edge", "_cross", *[f"_in_{v}" for v in values])


def running_max_before(df: DataFrame, key: str, order_col: str, bucket: Column, value: Column,
                       name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over earlier rows of the same ``key``.

    The running maximum is taken inside (key, bucket), and the maxima of the
    earlier buckets of the key -- a few rows per key -- are folded in, so a
    busy key is never sorted in one task.
    """
    d = df.withColumn("_b", bucket).withColumn("_v", value)
    inside = Window.partitionBy(key, "_b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("_v").over(inside))
    per_bucket = d.groupBy(key, "_b").agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_b", F.max("_bmax").over(earlier).alias("_off"))
    d = d.join(offsets, [key, "_b"], "left")
    return (d.withColumn(name, F.greatest("_in", "_off"))
            .drop("_b", "_v", "_in", "_off"))
