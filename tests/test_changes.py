"""Change jobs against the one-request-at-a-time replay in ``sequential``."""

from __future__ import annotations

import json
import os

import pytest

import sequential as seq
from innkeep import AS_OF
from innkeep.operators import admission, ingest, lifecycle, masterdata
from innkeep.operators.changes import materialize, own_frames
from innkeep.sources.tables import Tables, path_exists

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def outcomes(change_set, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in change_set.outcomes.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def tables(spark, folder):
    return Tables(spark, folder)


def statuses(df, key):
    return {r[key]: r["status"] for r in df.collect()}


def test_cancel(spark, folder):
    cs = lifecycle.cancel_bookings(tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert outcomes(cs, ["ok", "error_code"]) == seq.cancel(state)
    assert statuses(cs.tables["bookings"], "booking_id") == {
        k: v["status"] for k, v in state.bookings.items()}
    assert statuses(cs.tables["rooms"], "room_id") == {
        k: v["status"] for k, v in state.rooms.items()}


def test_pay(spark, folder):
    cs = lifecycle.pay_invoices(tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert outcomes(cs, ["ok", "error_code", "invoices_paid"]) == seq.pay(state)
    final = {r["invoice_id"]: (r["status"], r["payment_method"])
             for r in cs.tables["invoices"].collect()}
    assert final == {k: (v["status"], v["payment_method"]) for k, v in state.invoices.items()}


def test_check_in(spark, folder):
    cs = lifecycle.check_in_guests(tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert outcomes(cs, ["ok", "error_code", "bookings_checked_in"]) == seq.check_in(state)
    assert statuses(cs.tables["bookings"], "booking_id") == {
        k: v["status"] for k, v in state.bookings.items()}
    assert statuses(cs.tables["rooms"], "room_id") == {
        k: v["status"] for k, v in state.rooms.items()}
    assert {r["customer_id"]: r["cccd"] for r in cs.tables["customers"].collect()} == {
        k: v["cccd"] for k, v in state.customers.items()}


def test_check_out(spark, folder):
    cs = lifecycle.check_out_billing(tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert outcomes(cs, ["ok", "error_code", "invoices", "total"]) == seq.check_out(state)
    final = {r["invoice_id"]: (r["booking_id"], r["total_amount"], r["status"])
             for r in cs.tables["invoices"].collect()}
    assert final == {k: (v["booking_id"], v["total_amount"], v["status"])
                     for k, v in state.invoices.items()}


def test_extend(spark, folder):
    got = outcomes(lifecycle.extend_bookings(tables(spark, folder), AS_OF),
                   ["ok", "error_code", "new_check_out", "total_nights"])
    assert got == seq.extend(seq.State(folder))


def test_housekeeping(spark, folder):
    cs = lifecycle.apply_housekeeping(tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert outcomes(cs, ["ok", "error_code", "status_after"]) == seq.housekeeping(state)
    assert statuses(cs.tables["rooms"], "room_id") == {
        k: v["status"] for k, v in state.rooms.items()}


def test_add_charges(spark, folder):
    got = outcomes(lifecycle.add_service_charges(tables(spark, folder), AS_OF),
                   ["ok", "error_code", "quantity", "price"])
    assert got == seq.add_charges(seq.State(folder))


def test_remove_charges(spark, folder):
    got = outcomes(lifecycle.remove_service_charges(tables(spark, folder), AS_OF),
                   ["ok", "removed"])
    assert got == seq.remove_charges(seq.State(folder))


def test_admit(spark, folder):
    cs = admission.admit_bookings(tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert outcomes(cs, ["ok", "error_code", "rooms_booked"]) == seq.admit(state)
    final = {r["booking_id"]: (r["customer_id"], r["room_id"], r["check_in"], r["status"])
             for r in cs.tables["bookings"].collect()}
    assert final == {k: (v["customer_id"], v["room_id"], v["check_in"], v["status"])
                     for k, v in state.bookings.items()}


def test_register(spark, folder):
    got = outcomes(masterdata.register_customers(tables(spark, folder), AS_OF),
                   ["ok", "error_code", "country"])
    assert got == seq.register(seq.State(folder))


def test_customer_changes(spark, folder):
    cs = masterdata.apply_customer_changes(tables(spark, folder), AS_OF)
    want, rows = seq.customer_changes(seq.State(folder))
    assert outcomes(cs, ["ok", "error_code", "rows_affected"]) == want
    final = {r["customer_id"]: r["full_name"] for r in cs.tables["customers"].collect()}
    assert final == {k: v["full_name"] for k, v in rows.items()}


def test_room_changes(spark, folder):
    cs = masterdata.apply_room_changes(tables(spark, folder), AS_OF)
    trail = []
    want, rows = seq.room_changes(seq.State(folder), trail)
    got_trail = [(r["target_id"], json.loads(r["old_value"]).get("room_number"),
                  json.loads(r["new_value"]).get("room_number"),
                  json.loads(r["old_value"]).get("status"),
                  json.loads(r["new_value"]).get("status")) for r in cs.audit.collect()]
    assert sorted(got_trail, key=repr) == sorted(trail, key=repr)
    assert outcomes(cs, ["ok", "error_code", "status_after"]) == want
    final = {r["room_id"]: (r["room_number"], r["status"]) for r in cs.tables["rooms"].collect()}
    assert final == {k: (v["room_number"], v["status"]) for k, v in rows.items()}


def test_service_changes(spark, folder):
    cs = masterdata.apply_service_changes(tables(spark, folder), AS_OF)
    final = {r["service_id"]: (r["service_name"], r["price"])
             for r in cs.tables["services"].collect()}
    assert final == seq.service_changes(seq.State(folder))


def test_employee_changes(spark, folder):
    cs = masterdata.apply_employee_changes(tables(spark, folder), AS_OF)
    want, rows = seq.employee_changes(seq.State(folder))
    assert outcomes(cs, ["ok", "error_code"]) == want
    final = {r["employee_id"]: r["username"] for r in cs.tables["employees"].collect()}
    assert final == {k: v["username"] for k, v in rows.items()}


def test_room_import(spark, folder):
    cs = ingest.room_import(tables(spark, folder), AS_OF)
    got = {r["file"]: (r["inserted"], r["updated"], r["failed"]) for r in cs.outcomes.collect()}
    assert got == seq.room_import(seq.State(folder))


def test_jobs_remove_only_their_own_frames(spark):
    with own_frames(spark):
        outer = materialize(spark.range(3))
        with own_frames(spark):
            inner = materialize(spark.range(4))
            assert inner.count() == 4
        assert outer.count() == 3
        assert not path_exists(spark, os.path.dirname(inner.inputFiles()[0]))
    assert not path_exists(spark, os.path.dirname(outer.inputFiles()[0]))
