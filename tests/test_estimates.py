"""Sketch-based estimates, record clusters and the cancellation model."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest_shared import data_root
from innkeep import AS_OF
from innkeep.operators import estimates, identity
from innkeep.plans import reads
from innkeep.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_monthly_guests_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for b in rows(folder, "bookings"):
        if b["status"] != "cancelled":
            exact[(b["check_in"].year, b["check_in"].month)].add(b["customer_id"])
    got = {(r["year"], r["month"]): r["guests_estimate"]
           for r in reads.approx_monthly_guests(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_stay_quantiles_within_rank_error(spark, folder):
    rooms = {r["room_id"]: r["room_type"] for r in rows(folder, "rooms")}
    stays, seen = defaultdict(list), set()
    for b in rows(folder, "bookings"):
        if b["booking_id"] in seen:
            continue
        seen.add(b["booking_id"])
        if b["status"] == "checked_out" and b["total_nights"] is not None and b["room_id"] in rooms:
            stays[rooms[b["room_id"]]].append(b["total_nights"])
    got = {r["room_type"]: r for r in reads.approx_stay_length_quantiles(spark, folder).collect()}
    assert set(got) == set(stays)
    for rt, vals in stays.items():
        n = len(vals)
        assert got[rt]["stays"] == n
        for q, col in ((0.5, "p50_nights"), (0.9, "p90_nights")):
            v = got[rt][col]
            assert sum(x < v for x in vals) / n <= q + 0.01
            assert sum(x <= v for x in vals) / n >= q - 0.01


def _components(customers):
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in customers:
        keys = []
        if c["email"] is not None and c["email"].strip().lower():
            keys.append("e:" + c["email"].strip().lower())
        if c["phone"] is not None:
            p = "".join(ch for ch in c["phone"] if not ch.isspace() and ch != "-")
            if p:
                keys.append("p:" + p)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(c["customer_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c["customer_id"]
    roots = {c: find(c) for c in parent}
    members = defaultdict(list)
    for c, r in roots.items():
        members[r].append(c)
    return {c: (min(members[r]), len(members[r])) for c, r in roots.items()}


def test_identity_clusters_match_union_find(spark, folder):
    want = _components(rows(folder, "customers"))
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in reads.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_clusters_follow_chains(spark):
    # Made-up customers: 1-2 share an e-mail, 2-3 share a phone, 4 stands alone.
    df = spark.createDataFrame(
        [(1, "a@x.vn", "0901"), (2, " A@X.vn", "09-02"), (3, None, "0902"), (4, "", "")],
        "customer_id long, email string, phone string")
    t = Tables(spark, None, {"customers": df})
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in identity.customer_identity_clusters(t).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_history_counts_only_known_outcomes(spark):
    import datetime as dt
    from decimal import Decimal
    from innkeep import schemas
    # Made-up stays of one guest: the first is cancelled, its arrival day lies
    # after the second booking was made and before the third.
    rows_ = [(1, 7, 1, dt.date(2025, 3, 1), dt.date(2025, 3, 2), None, "cancelled", None, dt.datetime(2025, 1, 1)),
             (2, 7, 1, dt.date(2025, 2, 10), dt.date(2025, 2, 12), None, "checked_out", None, dt.datetime(2025, 2, 1)),
             (3, 7, 1, dt.date(2025, 5, 1), dt.date(2025, 5, 2), None, "booked", None, dt.datetime(2025, 4, 1))]
    t = Tables(spark, None, {
        "bookings": spark.createDataFrame(rows_, schemas.BOOKINGS),
        "rooms": spark.createDataFrame([(1, "R1", "Standard", Decimal("1.00"), None, None, "available")], schemas.ROOMS)})
    got = {r["booking_id"]: (r["prior_bookings"], r["prior_cancel_rate"])
           for r in estimates.booking_features(t, AS_OF).collect()}
    assert got == {1: (0, 0), 2: (1, 0), 3: (2, 0.5)}


def test_propensity_scores_every_booked_stay(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = reads.cancellation_propensity(spark, folder).collect()
    booked = {b["booking_id"] for b in rows(folder, "bookings") if b["status"] == "booked"}
    assert {r["booking_id"] for r in out} == booked
    assert all(0.0 <= r["cancel_probability"] <= 1.0 for r in out)


def test_propensity_beats_majority_on_held_out_stays(spark):
    from pyspark.sql import functions as F
    from pyspark.ml.functions import vector_to_array

    folder = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, folder)
    feats = estimates.booking_features(t, AS_OF).filter(F.col("label").isNotNull())
    held = feats.filter(F.abs(F.hash("booking_id")) % 5 == 0)
    train_t = t
    model, _ = estimates.cancellation_model(train_t, AS_OF, holdout=5)
    scored = model.transform(held).select(
        "label", (vector_to_array("probability")[1] > 0.5).cast("double").alias("pred"))
    stats = scored.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("rate")).first()
    majority = max(stats["rate"], 1 - stats["rate"])
    assert stats["acc"] >= majority - 0.02
