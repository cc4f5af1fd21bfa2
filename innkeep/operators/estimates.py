"""Approximate statistics and the cancellation model.

Sketches keep the per-group state small and mergeable: HyperLogLog++ for
distinct guests and the Greenwald-Khanna summary behind
``percentile_approx`` for stay lengths.  Exact distinct counts or exact
percentiles would hold every value of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.changes import materialize
from innkeep.sources.tables import Tables

# Relative standard deviation of the HyperLogLog++ sketch (1%).
GUESTS_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error about 1 / 10000.
QUANTILE_ACCURACY = 10000


def approx_monthly_guests(t: Tables, rsd: float = GUESTS_RSD) -> DataFrame:
    """Estimated distinct guests per check-in month over all history."""
    return (t.bookings.filter(F.col("status") != "cancelled")
            .groupBy(F.year("check_in").alias("year"), F.month("check_in").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("guests_estimate")))


def approx_stay_length_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile nights of completed stays per room type."""
    stays = (t.bookings_once.filter((F.col("status") == "checked_out")
                                    & F.col("total_nights").isNotNull())
             .select("room_id", "total_nights")
             .join(t.rooms.select("room_id", "room_type"), "room_id"))
    q = F.percentile_approx("total_nights", [0.5, 0.9], accuracy)
    return (stays.groupBy("room_type")
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("room_type", "stays", F.col("q")[0].cast("int").alias("p50_nights"),
                    F.col("q")[1].cast("int").alias("p90_nights")))


# ---------------------------------------------------------------------------
# Cancellation propensity
# ---------------------------------------------------------------------------

FEATURES = ["lead_days", "nights", "in_group", "price", "check_in_month", "check_in_dow",
            "open_ended", "prior_bookings", "prior_cancel_rate", "type_index"]


def prefix_sums(df: DataFrame, key: str, order: list[str], bucket, values: dict) -> DataFrame:
    """Add, per row, the sums of ``values`` over earlier rows of the same ``key``.

    A plain running window per key would put a busy key (the travel agency
    holds a tenth of all bookings) into one task.  Instead rows are split by
    ``key`` and a ``bucket`` that grows with ``order`` (a month): running sums
    run inside each (key, bucket), and the per-bucket totals -- a few dozen
    rows per key -- supply the offsets.
    """
    from pyspark.sql import Window

    df = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    for name, v in values.items():
        df = df.withColumn(f"_in_{name}", F.coalesce(F.sum(v).over(inside), F.lit(0.0)))
    totals = df.groupBy(key, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{name}") for name, v in values.items()])
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0.0)).alias(f"_off_{name}")
        for name in values])
    out = df.join(offsets, [key, "_bucket"])
    for name in values:
        out = out.withColumn(name, F.col(f"_in_{name}") + F.col(f"_off_{name}"))
    return out.drop("_bucket", *[f"_in_{n}" for n in values], *[f"_off_{n}" for n in values])


def booking_features(t: Tables, as_of: str) -> DataFrame:
    """One feature row per booking, with ``label`` 1 for cancelled, 0 for completed.

    The guest's history counts only what was known when this booking was made:
    earlier bookings, and outcomes from the day they are certain, which is the
    planned arrival for a cancellation and the departure for a finished stay.
    """
    from pyspark.sql import Window

    r = t.rooms.select("room_id", "price", "room_type")
    b = t.bookings_once
    made = b.withColumn("_at", F.col("created_at")).withColumn("_one", F.lit(1.0)).withColumn(
        "_cancel", F.lit(0.0)).withColumn("_done", F.lit(0.0))
    cancelled = F.col("status") == "cancelled"
    day = F.when(cancelled, F.col("check_in")).otherwise(E.stay_end())
    settled = b.filter(F.col("status").isin("cancelled", "checked_out")).select(
        "customer_id", "booking_id",
        F.greatest("created_at", day.cast(b.schema["created_at"].dataType)).alias("_at"),
        F.lit(0.0).alias("_one"), cancelled.cast("double").alias("_cancel"),
        F.lit(1.0).alias("_done"))
    b = prefix_sums(made.unionByName(settled, allowMissingColumns=True), "customer_id",
                    ["_at", F.desc("_one"), "booking_id"], F.trunc("_at", "month"),
                    {"prior_bookings": F.col("_one"), "_prior_cancel": F.col("_cancel"),
                     "_prior_done": F.col("_done")}).filter("_one = 1")
    f = (b.join(r, "room_id", "left")
         .withColumn("lead_days", F.datediff("check_in", F.to_date("created_at")).cast("double"))
         .withColumn("nights", F.datediff(E.stay_end(), "check_in").cast("double"))
         .withColumn("in_group", F.col("booking_group_id").isNotNull().cast("double"))
         .withColumn("price", F.coalesce(F.col("price").cast("double"), F.lit(0.0)))
         .withColumn("check_in_month", F.month("check_in").cast("double"))
         .withColumn("check_in_dow", F.dayofweek("check_in").cast("double"))
         .withColumn("open_ended", F.col("check_out").isNull().cast("double"))
         .withColumn("prior_cancel_rate",
                     F.coalesce(F.try_divide("_prior_cancel", "_prior_done"), F.lit(0.0)))
         .withColumn("label", F.when(F.col("status") == "cancelled", 1.0)
                     .when(F.col("status") == "checked_out", 0.0)))
    types = (t.rooms.select("room_type").distinct()
             .withColumn("type_index", F.dense_rank().over(Window.orderBy("room_type")) * 1.0))
    return f.join(F.broadcast(types), "room_type", "left").fillna({"type_index": 0.0})


def cancellation_model(t: Tables, as_of: str, holdout: int | None = None, seed: int = 7):
    """Fit a gradient-boosted classifier on finished stays; returns (model, features).

    With ``holdout`` = k, the stays whose booking id hashes to 0 modulo k are
    kept out of training so that they can measure the model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    # Training reads the features many times over, and scoring once more.
    feats = materialize(booking_features(t, as_of).select(
        "booking_id", "customer_id", "room_id", "check_in", "status", "label", *FEATURES))
    train = feats.filter(F.col("label").isNotNull())
    if holdout:
        train = train.filter(F.abs(F.hash("booking_id")) % holdout != 0)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            GBTClassifier(labelCol="label", featuresCol="features", maxIter=20,
                                          maxDepth=4, seed=seed)])
    return pipe.fit(train), feats


def cancellation_propensity(t: Tables, as_of: str) -> DataFrame:
    """Score every booked stay with its estimated probability of being cancelled."""
    from pyspark.ml.functions import vector_to_array

    model, feats = cancellation_model(t, as_of)
    booked = feats.filter(F.col("status") == "booked")
    scored = model.transform(booked)
    return scored.select("booking_id", "customer_id", "room_id", "check_in",
                         vector_to_array("probability")[1].alias("cancel_probability"))


#: Nights that a forecast covers, and past nights that it learns from.
FORECAST_NIGHTS, LEARNED_NIGHTS = 90, 365


def room_demand_forecast(t: Tables, as_of: str, nights: int = FORECAST_NIGHTS) -> DataFrame:
    """Rooms of each type expected to be taken on each of the next nights.

    The booking curve of a room type says how many stays are still booked
    within so many days of a night; it is the average over the past year.  A
    forecast adds what the curve says is to come to the stays on the books.
    Bookings made from ``as_of`` on are unknown and change nothing.
    """
    today = F.lit(as_of).cast("date")
    known = t.bookings_once.filter((F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")) & (F.col("status") != "cancelled")).select(
        "room_id", "check_in", E.stay_end().alias("stay_end"), F.to_date("created_at").alias("created"))
    stays = known.join(t.rooms.select("room_id", "room_type"), "room_id")

    def covered(first: Column, last: Column) -> DataFrame:
        """Each stay on each of its nights from ``first`` up to ``last``."""
        start, end = F.greatest("check_in", first), F.least(F.date_sub("stay_end", 1), last)
        return stays.filter(start <= end).select("room_type", "created", F.explode(F.sequence(start, end)).alias("night"))

    books = covered(today, F.date_add(today, nights - 1)).groupBy("room_type", "night").agg(F.count(F.lit(1)).alias("on_books"))
    # A stay counts as still to come at all leads from its own on; a booking made after the night always does.
    lead = F.greatest(F.datediff("night", "created"), F.lit(0))
    curve = covered(F.date_sub(today, LEARNED_NIGHTS), F.date_sub(today, 1)).select("room_type", lead.alias("lead")).filter(
        F.col("lead") < nights).groupBy("room_type", "lead").agg(F.count(F.lit(1)).alias("n"))
    # One row per room type and lead.
    upto = Window.partitionBy("room_type").orderBy("ahead")
    ahead = t.rooms.select("room_type").distinct().select("room_type", F.explode(F.sequence(F.lit(0), F.lit(nights - 1))).alias("ahead"))
    ahead = ahead.join(curve.withColumnRenamed("lead", "ahead"), ["room_type", "ahead"], "left").withColumn(
        "to_come", F.coalesce(F.sum("n").over(upto), F.lit(0)) / LEARNED_NIGHTS)
    found = ahead.withColumn("night", F.date_add(today, F.col("ahead"))).join(books, ["room_type", "night"], "left").withColumn(
        "on_books", F.coalesce("on_books", F.lit(0)).cast("long"))
    return found.select("night", "room_type", "on_books", (F.col("on_books") + F.col("to_come")).cast("double").alias("forecast"))
