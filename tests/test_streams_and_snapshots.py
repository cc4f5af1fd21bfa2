"""Streams (including a restart), snapshots, sheet normalisation and JSON export."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import sequential as seq
from compare import canon
from conftest_shared import data_root
from innkeep.operators.activity import audit_activity_by_hour
from innkeep.operators.ingest import normalize_room_rows
from innkeep.plans import changes, streams
from innkeep.sources import snapshot
from innkeep.sources.tables import Tables
from innkeep.streaming import audit_stream, desk_stream


def _split(src: str, dest: str, name: str, parts: int) -> list[str]:
    """Write a table as several files (in file order), as if it arrived in pieces."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_audit_stream_survives_restart(spark, monkeypatch):
    monkeypatch.setattr(audit_stream, "MOST_PARTS", 2)
    folder = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="audit-stream-", dir="/tmp")
    incoming = os.path.join(work, "in")
    staging = os.path.join(work, "staging")
    os.makedirs(incoming)
    os.makedirs(staging)
    pieces = _split(os.path.join(folder, "audit_logs.parquet"), staging, "audit", 4)
    for p in pieces[:2]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = audit_stream.start(spark, incoming, out, ckpt, files_per_batch=1)
    q.awaitTermination()
    for p in pieces[2:]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    q = audit_stream.start(spark, incoming, out, ckpt, files_per_batch=1)
    q.awaitTermination()
    got = audit_stream.hourly_counts(spark, out).collect()
    want = audit_activity_by_hour(Tables(spark, folder)).collect()
    assert canon(got) == canon(want)
    # Merged parts hold one row a key, however many batches have changed it.
    last = spark.read.parquet(f"{out}/{audit_stream.COMMITS}").orderBy("batch_id", ascending=False).first()
    assert last.batch_id >= 3 and all(len(parts) <= 2 for parts in last.parts.values())


def test_stream_job_equals_batch_counts(spark):
    folder = os.path.join(data_root(), "odd")
    got = streams.stream_audit_activity(spark, folder).collect()
    want = audit_activity_by_hour(Tables(spark, folder)).collect()
    assert canon(got) == canon(want)


def test_desk_stream_equals_replay_across_a_restart(spark, monkeypatch):
    monkeypatch.setattr(desk_stream, "MOST_LAYERS", 2)
    folder = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="desk-stream-", dir="/tmp")
    incoming, staging = os.path.join(work, "in"), os.path.join(work, "staging")
    os.makedirs(incoming)
    os.makedirs(staging)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for piece in _split(os.path.join(folder, "desk_requests.parquet"), staging, "desk", 2):
        os.rename(piece, os.path.join(incoming, os.path.basename(piece)))
        desk_stream.start(spark, incoming, folder, out, ckpt, "2025-07-01").awaitTermination()
    state = seq.State(folder)
    rows = desk_stream.outcomes(spark, out).collect()
    assert {r.seq: (r.ok, r.error_code) for r in rows} == seq.desk(state) and len({r.seq for r in rows}) == len(rows)
    assert {r.batch_id for r in rows} == {0, 1}
    tables, where = desk_stream.latest_state(spark, out, folder)
    assert {r.booking_id: r.status for r in tables.bookings.collect()} == {k: r["status"] for k, r in state.bookings.items()}
    assert {r.invoice_id: (r.status, r.total_amount) for r in tables.invoices.collect()} == {
        k: (r["status"], r["total_amount"]) for k, r in state.invoices.items()}
    # The audit log itself is never written again.
    assert where["audit_logs"][0].startswith(folder) and len(where["bookings"]) == 1


def test_ingest_snapshot_counts_and_manifest(spark):
    folder = os.path.join(data_root(), "odd")
    path, counts = snapshot.ingest_snapshot(spark, folder)
    got = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in counts.collect()}
    for name, (read, written) in got.items():
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        assert read == table.num_rows
        assert written == len(set(tuple(sorted(r.items())) for r in
                                  [{k: str(v) for k, v in row.items()} for row in
                                   table.to_pylist()]))
    assert snapshot.committed(spark, path)


def test_schema_drift_fails(spark):
    work = tempfile.mkdtemp(prefix="drift-", dir="/tmp")
    # A made-up rooms file whose price column is text instead of a decimal.
    pq.write_table(pa.table({"room_id": [1], "room_number": ["P1"], "room_type": ["x"],
                             "price": ["100"], "image": [None], "services": [None],
                             "status": ["available"]}), os.path.join(work, "rooms.parquet"))
    from innkeep import schemas
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.check_schema(spark, os.path.join(work, "rooms.parquet"), schemas.ROOMS)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_normalize_rows_match_rules(spark, name):
    folder = os.path.join(data_root(), name)
    got = {(r["file"], r["row_no"]): (r["room_number"], r["room_type"], r["price"], r["status"])
           for r in normalize_room_rows(Tables(spark, folder).room_sheet_rows).collect()}
    want = {}
    for row in seq.load(folder, "room_sheet_rows"):
        n = seq.sheet_row(row["cells"])
        if n is not None:
            want[(row["file"], row["row_no"])] = n
    assert got == want


def test_outcomes_are_read_back_from_snapshot(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = changes.cancel_bookings(spark, folder)
    assert out.count() == sum(1 for r in seq.load(folder, "desk_requests")
                              if r["kind"] == "cancel")
    json.dumps(out.schema.jsonValue())


def test_snapshot_tables_skip_dedup_and_agree(spark):
    from innkeep.operators import reports
    folder = os.path.join(data_root(), "odd")
    path, _ = snapshot.ingest_snapshot(spark, folder)
    snap = Tables(spark, path)
    assert snap.deduplicated and not Tables(spark, folder).deduplicated
    assert (canon(reports.booking_trend(snap).collect())
            == canon(reports.booking_trend(Tables(spark, folder)).collect()))


def test_recent_activities_widens_past_orphans(spark):
    import datetime as dt
    from decimal import Decimal
    from innkeep import schemas
    from innkeep.operators.activity import recent_activities
    # Made-up stays: the 400 newest belong to a guest who no longer exists.
    base = dt.datetime(2025, 1, 1)
    rows = [(i, 1 if i <= 100 else 999, 1, dt.date(2025, 2, 1), None, None, "booked", None,
             base + dt.timedelta(minutes=i)) for i in range(1, 501)]
    t = Tables(spark, None, {
        "bookings": spark.createDataFrame(rows, schemas.BOOKINGS),
        "customers": spark.createDataFrame(
            [(1, "An", None, "0901", "Việt Nam", None, "customer", base)], schemas.CUSTOMERS),
        "rooms": spark.createDataFrame(
            [(1, "R1", "Standard", Decimal("1.00"), None, None, "available")], schemas.ROOMS),
        "invoices": spark.createDataFrame([], schemas.INVOICES)})
    got = [r["booking_id"] for r in recent_activities(t).collect()]
    assert got == list(range(100, 50, -1))
