"""How jobs spread their work over tasks, on rows made up for the tests."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from innkeep import schemas
from innkeep.operators import admission, billing, estimates, yield_reports
from innkeep.sources.tables import Tables
from innkeep.streaming import desk_stream


def tables(spark, **rows: list[dict]) -> Tables:
    return Tables(spark, None, {name: spark.createDataFrame([tuple(r.get(c) for c in schemas.ALL[name].fieldNames()) for r in found], schemas.ALL[name])
                                for name, found in rows.items()})


@contextmanager
def settings(spark, **values: str):
    """Session settings, with ``_`` for ``.``, for the time of a test."""
    values = {f"spark.sql.{k.replace('_', '.')}": v for k, v in values.items()}
    before = {k: spark.conf.get(k) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def hotel(spark, n: int = 200) -> Tables:
    stays = [{"booking_id": k, "customer_id": 1, "room_id": 1, "check_in": date(2025, 1, 30), "check_out": date(2025, 2, 3), "status": "checked_out",
              "booking_group_id": "G" if k < 2 else None} for k in range(n)]
    return tables(spark, bookings=stays, rooms=[{"room_id": 1, "room_number": "A-1", "room_type": "Single", "status": "available"}],
                  customers=[{"customer_id": 1, "full_name": "A"}], services=[], booking_services=[],
                  invoices=[{"invoice_id": k, "booking_id": k, "status": "paid", "room_amount": Decimal(8)} for k in range(n)])


def test_invoices_without_a_group_are_spread(spark):
    with settings(spark, adaptive_enabled="false", autoBroadcastJoinThreshold="-1"):
        found = billing.invoice_documents(hotel(spark)).select("invoice_id", F.size("group_invoices").alias("n"), F.spark_partition_id().alias("task")).collect()
    assert {x.invoice_id: x.n for x in found if x.invoice_id < 2} == {0: 2, 1: 2}
    alone = [x.task for x in found if x.invoice_id >= 2]
    assert len(alone) == 198 and max(map(alone.count, set(alone))) < 100


def test_payments_meet_stays_before_their_nights(spark):
    found = yield_reports.room_yield_by_month(hotel(spark))
    assert {(x.month, x.sold_nights, float(x.room_revenue)) for x in found.collect()} == {(1, 400, 800.0), (2, 400, 800.0)}
    # Parents come first in a plan.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join LeftOuter")


def test_features_are_computed_once(spark, sf_small):
    _, features = estimates.cancellation_model(Tables(spark, sf_small), "2025-07-01")
    assert "Window" not in features._jdf.queryExecution().optimizedPlan().toString()


def test_rounds_broadcast_nothing(spark, monkeypatch):
    plans, keep = [], admission.materialize

    def watched(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return keep(df)

    monkeypatch.setattr(admission, "materialize", watched)
    cand = spark.createDataFrame([(1,), (2,), (3,)], "seq long")
    cells = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2)], "seq long, cell long")
    edges = spark.createDataFrame([], "a long, b long")
    assert {x.seq for x in admission.first_fit(cand, cells, edges).collect()} == {1, 3}
    assert plans and not any("Broadcast" in x for x in plans)


def test_waiting_files_are_applied_in_order_of_their_requests(spark, tmp_path):
    rows = {"rooms": [{"room_id": 1, "room_number": "A-1", "room_type": "Single", "status": "booked", "price": Decimal(1)}],
            "customers": [{"customer_id": 1, "full_name": "A"}],
            "bookings": [{"booking_id": 1, "customer_id": 1, "room_id": 1, "check_in": date(2025, 7, 5), "status": "booked"}]}
    for name in schemas.STORED:
        getattr(tables(spark, **{name: rows.get(name, [])}), name).write.parquet(f"{tmp_path}/{name}.parquet")
    for number in (2, 1):
        request = {"seq": number, "kind": "cancel", "booking_id": 1, "actor_role": "manager"}
        tables(spark, desk_requests=[request]).desk_requests.coalesce(1).write.mode("append").parquet(f"{tmp_path}/requests")
    desk_stream.start(spark, f"{tmp_path}/requests", str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint", "2025-07-01").awaitTermination()
    found = {x.seq: (x.ok, x.batch_id) for x in desk_stream.outcomes(spark, f"{tmp_path}/out").collect()}
    assert found == {1: (True, 0), 2: (False, 0)}
