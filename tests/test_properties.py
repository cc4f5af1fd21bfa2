"""Property tests: random small request tables, batch job == one-at-a-time replay.

Every table here is made up for the test: a handful of rooms, guests and
stays around one business day, and requests drawn to hit the awkward cases
(inverted or open-ended windows, rooms listed twice, missing targets, group
requests, whitespace in identity fields, shared e-mails and phones).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import sequential as seq
from innkeep import AS_OF, schemas
from innkeep.operators import admission, lifecycle, masterdata
from innkeep.sources.tables import Tables

DAY0 = dt.date(2025, 6, 25)
SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "6")), deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

day = st.integers(0, 14).map(lambda d: DAY0 + dt.timedelta(days=d))
maybe_day = st.one_of(st.none(), day)
room_status = st.sampled_from(["available", "maintenance", "dirty", "cleaning", "inspected",
                               "booked", "checked_in"])
booking_status = st.sampled_from(["booked", "checked_in", "checked_out", "cancelled"])
TS = dt.datetime(2025, 1, 1)


def write_tables(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="prop-", dir="/tmp")
    for name, schema in schemas.ALL.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def base_tables(rooms, bookings, customers=None):
    customers = customers or [
        {"customer_id": c, "full_name": f"Guest {c}", "email": f"g{c}@x.vn",
         "phone": f"090{c}", "country": "Việt Nam", "cccd": None, "role": "customer",
         "created_at": TS} for c in (1, 2, 3)]
    return {
        "rooms": [{"room_id": i + 1, "room_number": f"R{i + 1}", "room_type": "Standard",
                   "price": Decimal("100.00"), "image": None, "services": None, "status": s}
                  for i, s in enumerate(rooms)],
        "customers": customers,
        "bookings": bookings,
        "services": [{"service_id": 1, "service_name": "Spa", "price": Decimal("10.00")}],
    }


def stored_bookings(draw, n_rooms, groups=False):
    out = []
    for i in range(draw(st.integers(0, 6))):
        ci = draw(day)
        co = draw(st.one_of(st.none(), st.integers(-2, 5).map(lambda k: ci + dt.timedelta(days=k))))
        out.append({"booking_id": i + 1, "customer_id": draw(st.sampled_from([1, 2, 3, 9])),
                    "room_id": draw(st.integers(1, n_rooms + 1)), "check_in": ci,
                    "check_out": co, "total_nights": draw(st.one_of(st.none(), st.integers(-2, 3))),
                    "status": draw(booking_status),
                    "booking_group_id": draw(st.sampled_from([None, "G1", "G2"])) if groups
                    else None,
                    "created_at": TS})
    if out and draw(st.booleans()):
        out.append(dict(out[0]))
    return out


@st.composite
def admission_case(draw):
    n_rooms = draw(st.integers(1, 3))
    rooms = draw(st.lists(room_status, min_size=n_rooms, max_size=n_rooms))
    bookings = stored_bookings(draw, n_rooms)
    reqs = []
    for s in range(1, draw(st.integers(1, 12)) + 1):
        ids = draw(st.one_of(st.none(), st.lists(st.integers(1, n_rooms + 1), max_size=3)))
        ci = draw(maybe_day)
        co = draw(st.one_of(st.none(), day))
        reqs.append({"seq": s, "kind": "book", "received_at": TS,
                     "actor_id": draw(st.sampled_from([None, 1, 2])),
                     "actor_role": draw(st.sampled_from(["customer", "Lễ tân"])),
                     "customer_id": draw(st.sampled_from([None, 1, 3])), "room_ids": ids,
                     "room_id": draw(st.one_of(st.none(), st.integers(1, n_rooms))),
                     "check_in": ci, "check_out": co})
    return rooms, bookings, reqs


@SETTINGS
@given(case=admission_case())
def test_admission_equals_replay(spark, case):
    rooms, bookings, reqs = case
    folder = write_tables(spark, {**base_tables(rooms, bookings), "desk_requests": reqs})
    got = {r["seq"]: (r["ok"], r["error_code"], r["rooms_booked"])
           for r in admission.admit_bookings(Tables(spark, folder), AS_OF).outcomes.collect()}
    assert got == seq.admit(seq.State(folder))


ident = st.sampled_from(["Guest 1", " guest 1 ", "GUEST 2", "Guest 3", "", None])
phones = st.sampled_from(["0901", " 0901", "0902", "0903", None])
cccds = st.sampled_from(["111", " 111 ", "222", "   ", "", None])


@st.composite
def check_in_case(draw):
    n_rooms = 3
    rooms = draw(st.lists(room_status, min_size=n_rooms, max_size=n_rooms))
    bookings = stored_bookings(draw, n_rooms, groups=True)
    customers = [{"customer_id": c, "full_name": f"Guest {c}", "email": None,
                  "phone": f"090{c}", "country": "Việt Nam",
                  "cccd": draw(st.sampled_from([None, "", "111", "222"])), "role": "customer",
                  "created_at": TS} for c in (1, 2, 3)]
    reqs = [{"seq": s, "kind": "check_in", "received_at": TS, "actor_role": "Lễ tân",
             "booking_id": draw(st.integers(1, 7)), "full_name": draw(ident),
             "phone": draw(phones), "cccd": draw(cccds), "group_flag": draw(st.booleans())}
            for s in range(1, draw(st.integers(1, 10)) + 1)]
    return rooms, bookings, customers, reqs


@SETTINGS
@given(case=check_in_case())
def test_check_in_equals_replay(spark, case):
    rooms, bookings, customers, reqs = case
    folder = write_tables(spark, {**base_tables(rooms, bookings, customers),
                                  "desk_requests": reqs})
    got = {r["seq"]: (r["ok"], r["error_code"], r["bookings_checked_in"])
           for r in lifecycle.check_in_guests(Tables(spark, folder), AS_OF).outcomes.collect()}
    assert got == seq.check_in(seq.State(folder))


@st.composite
def pay_case(draw):
    bookings = stored_bookings(draw, 2, groups=True)
    invoices = [{"invoice_id": i + 1, "booking_id": draw(st.integers(1, 7)),
                 "room_amount": Decimal("1.00"), "service_amount": Decimal("0.00"),
                 "total_amount": Decimal("1.00"),
                 "status": draw(st.sampled_from(["paid", "unpaid", "void"])),
                 "created_at": TS} for i in range(draw(st.integers(0, 6)))]
    reqs = [{"seq": s, "kind": "pay", "received_at": TS, "actor_role": "customer",
             "actor_id": 1, "invoice_id": draw(st.one_of(st.none(), st.integers(1, 7))),
             "payment_method": draw(st.sampled_from([None, "", "card", " cash "])),
             "group_flag": draw(st.booleans())}
            for s in range(1, draw(st.integers(1, 10)) + 1)]
    return bookings, invoices, reqs


@SETTINGS
@given(case=pay_case())
def test_pay_equals_replay(spark, case):
    bookings, invoices, reqs = case
    folder = write_tables(spark, {**base_tables(["available", "dirty"], bookings),
                                  "invoices": invoices, "desk_requests": reqs})
    got = {r["seq"]: (r["ok"], r["error_code"], r["invoices_paid"])
           for r in lifecycle.pay_invoices(Tables(spark, folder), AS_OF).outcomes.collect()}
    assert got == seq.pay(seq.State(folder))


@st.composite
def extend_case(draw):
    bookings = stored_bookings(draw, 2)
    reqs = [{"seq": s, "kind": "extend", "received_at": TS,
             "actor_role": draw(st.sampled_from(["customer", "Quản lý"])),
             "actor_id": draw(st.sampled_from([None, 1, 2])),
             "booking_id": draw(st.integers(1, 7)), "new_check_out": draw(maybe_day)}
            for s in range(1, draw(st.integers(1, 10)) + 1)]
    return bookings, reqs


@SETTINGS
@given(case=extend_case())
def test_extend_equals_replay(spark, case):
    bookings, reqs = case
    folder = write_tables(spark, {**base_tables(["available", "booked"], bookings),
                                  "desk_requests": reqs})
    got = {r["seq"]: (r["ok"], r["error_code"], r["new_check_out"], r["total_nights"])
           for r in lifecycle.extend_bookings(Tables(spark, folder), AS_OF).outcomes.collect()}
    assert got == seq.extend(seq.State(folder))


@st.composite
def housekeeping_case(draw):
    rooms = draw(st.lists(room_status, min_size=2, max_size=2))
    reqs = [{"seq": s, "kind": draw(st.sampled_from(["clean_start", "clean_finish",
                                                      "clean_confirm"])),
             "received_at": TS, "actor_role": "Lễ tân",
             "room_id": draw(st.one_of(st.none(), st.integers(1, 3)))}
            for s in range(1, draw(st.integers(1, 12)) + 1)]
    return rooms, reqs


@SETTINGS
@given(case=housekeeping_case())
def test_housekeeping_equals_replay(spark, case):
    rooms, reqs = case
    folder = write_tables(spark, {**base_tables(rooms, []), "desk_requests": reqs})
    got = {r["seq"]: (r["ok"], r["error_code"], r["status_after"])
           for r in lifecycle.apply_housekeeping(Tables(spark, folder), AS_OF).outcomes.collect()}
    assert got == seq.housekeeping(seq.State(folder))


contacts = st.sampled_from(["a@x.vn", " A@x.VN", "b@x.vn", "", None])
signup_phones = st.sampled_from(["0901", "0999", "+1555", "", None])


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["An", "", None]), contacts, signup_phones),
                     min_size=1, max_size=10))
def test_register_equals_replay(spark, rows):
    signups = [{"seq": i + 1, "received_at": TS, "full_name": n, "email": e, "phone": p,
                "cccd": None} for i, (n, e, p) in enumerate(rows)]
    folder = write_tables(spark, {**base_tables(["available"], []), "signups": signups})
    got = {r["seq"]: (r["ok"], r["error_code"], r["country"])
           for r in masterdata.register_customers(Tables(spark, folder), AS_OF)
           .outcomes.collect()}
    assert got == seq.register(seq.State(folder))


@st.composite
def employee_case(draw):
    employees = [{"employee_id": i + 1, "full_name": f"Staff {i + 1}",
                  "username": draw(st.sampled_from(["an", "AN", "binh", "chi"])),
                  "role": "Lễ tân", "status": "active", "created_at": TS} for i in range(3)]
    changes = []
    for s in range(1, draw(st.integers(1, 10)) + 1):
        op = draw(st.sampled_from(["insert", "update", "delete"]))
        changes.append({"seq": s, "received_at": TS, "actor_id": draw(st.integers(1, 5)),
                        "actor_role": "Giám đốc", "entity": "employee", "op": op,
                        "target_id": None if op == "insert" else draw(st.integers(1, 6)),
                        "full_name": draw(st.sampled_from(["X", "", None])),
                        "username": draw(st.sampled_from(["an", "Binh", "dung", None])),
                        "role": draw(st.sampled_from(["Lễ tân", None])),
                        "status": draw(st.sampled_from([None, "locked"]))})
    return employees, changes


@SETTINGS
@given(case=employee_case())
def test_employee_changes_equal_replay(spark, case):
    employees, changes = case
    folder = write_tables(spark, {**base_tables(["available"], []), "employees": employees,
                                  "master_changes": changes})
    cs = masterdata.apply_employee_changes(Tables(spark, folder), AS_OF)
    want, rows = seq.employee_changes(seq.State(folder))
    assert {r["seq"]: (r["ok"], r["error_code"]) for r in cs.outcomes.collect()} == want
    assert ({r["employee_id"]: r["username"] for r in cs.tables["employees"].collect()}
            == {k: v["username"] for k, v in rows.items()})


@st.composite
def check_out_case(draw):
    bookings = stored_bookings(draw, 2, groups=True)
    lines = [{"id": i + 1, "booking_id": draw(st.integers(1, 7)),
              "service_id": draw(st.sampled_from([1, 2])),
              "quantity": draw(st.one_of(st.none(), st.integers(-2, 3))),
              "price": Decimal("9.00"), "created_at": TS} for i in range(draw(st.integers(0, 5)))]
    invoices = [{"invoice_id": 1, "booking_id": draw(st.integers(1, 7)),
                 "room_amount": Decimal("1.00"), "service_amount": Decimal("0.00"),
                 "total_amount": Decimal("1.00"), "status": "unpaid", "created_at": TS}]
    sur = st.one_of(st.none(), st.fixed_dictionaries({
        "checkin_early": st.sampled_from([None, Decimal("5.00")]),
        "checkout_late": st.sampled_from([None, Decimal("7.50")]),
        "extra_people": st.just(None), "extra_bed": st.sampled_from([None, Decimal("1.00")]),
        "description": st.sampled_from([None, "late"])}))
    reqs = [{"seq": s, "kind": "check_out", "received_at": TS, "actor_role": "Lễ tân",
             "actor_id": 1, "booking_id": draw(st.integers(1, 7)),
             "group_flag": draw(st.booleans()), "surcharges": draw(sur)}
            for s in range(1, draw(st.integers(1, 8)) + 1)]
    return bookings, lines, invoices, reqs


@SETTINGS
@given(case=check_out_case())
def test_check_out_equals_replay(spark, case):
    bookings, lines, invoices, reqs = case
    folder = write_tables(spark, {**base_tables(["checked_in", "dirty"], bookings),
                                  "booking_services": lines, "invoices": invoices,
                                  "desk_requests": reqs})
    cs = lifecycle.check_out_billing(Tables(spark, folder), AS_OF)
    state = seq.State(folder)
    assert ({r["seq"]: (r["ok"], r["error_code"], r["invoices"], r["total"])
             for r in cs.outcomes.collect()} == seq.check_out(state))
    assert ({r["invoice_id"]: (r["booking_id"], r["total_amount"])
             for r in cs.tables["invoices"].collect()}
            == {k: (v["booking_id"], v["total_amount"]) for k, v in state.invoices.items()})


@st.composite
def master_case(draw, entity):
    changes = []
    for s in range(1, draw(st.integers(1, 10)) + 1):
        op = draw(st.sampled_from(["insert", "update", "delete"]))
        changes.append({"seq": s, "received_at": TS, "actor_id": draw(st.integers(1, 4)),
                        "actor_role": draw(st.sampled_from(["Giám đốc", "Lễ tân", "customer"])),
                        "entity": entity, "op": op,
                        "target_id": None if op == "insert" else draw(st.integers(1, 6)),
                        "full_name": draw(st.sampled_from(["X", None])),
                        "phone": draw(st.sampled_from(["+1555", "0901", None])),
                        "room_number": draw(st.sampled_from(["A1", None])),
                        "room_type": "Suite", "price": Decimal("3.00"),
                        "status": draw(st.sampled_from([None, "maintenance"]))})
    return changes


@SETTINGS
@given(changes=master_case("room"))
def test_room_changes_equal_replay(spark, changes):
    folder = write_tables(spark, {**base_tables(["available", "dirty", "booked"], []),
                                  "master_changes": changes})
    cs = masterdata.apply_room_changes(Tables(spark, folder), AS_OF)
    want, rows = seq.room_changes(seq.State(folder))
    assert {r["seq"]: (r["ok"], r["error_code"], r["status_after"])
            for r in cs.outcomes.collect()} == want
    assert ({r["room_id"]: (r["room_number"], r["status"]) for r in cs.tables["rooms"].collect()}
            == {k: (v["room_number"], v["status"]) for k, v in rows.items()})
    assert cs.audit.count() == sum(1 for c in changes if c["op"] == "update"
                                   and want[c["seq"]][0])


@SETTINGS
@given(changes=master_case("customer"))
def test_customer_changes_equal_replay(spark, changes):
    folder = write_tables(spark, {**base_tables(["available"], []), "master_changes": changes})
    cs = masterdata.apply_customer_changes(Tables(spark, folder), AS_OF)
    want, rows = seq.customer_changes(seq.State(folder))
    assert {r["seq"]: (r["ok"], r["error_code"], r["rows_affected"])
            for r in cs.outcomes.collect()} == want
    assert ({r["customer_id"]: r["full_name"] for r in cs.tables["customers"].collect()}
            == {k: v["full_name"] for k, v in rows.items()})


cell_values = {
    "Số phòng": st.sampled_from(["r1", " R1 ", "R2", "sep=x", ""]),
    "Loại phòng": st.sampled_from(["Suite", ""]),
    "Giá phòng": st.sampled_from(["450000", "450,000", "0", "abc", "-1.5", ""]),
    "Trạng thái": st.sampled_from([" Trống ", "Bảo trì", "closed", ""]),
    "STT": st.sampled_from(["1", "sep=,"]),
}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a.xlsx", "b.xlsx"]),
                               st.fixed_dictionaries(cell_values)), min_size=1, max_size=10))
def test_room_import_equals_replay(spark, rows):
    sheet = []
    for i, (f, cells) in enumerate(rows):
        sheet.append({"file": f, "row_no": i + 2,
                      "cells": [{"header": h, "value": v} for h, v in cells.items() if v]})
    folder = write_tables(spark, {**base_tables(["available", "dirty"], []),
                                  "room_sheet_rows": sheet})
    from innkeep.operators import ingest
    got = {r["file"]: (r["inserted"], r["updated"], r["failed"])
           for r in ingest.room_import(Tables(spark, folder), AS_OF).outcomes.collect()}
    assert got == seq.room_import(seq.State(folder))
