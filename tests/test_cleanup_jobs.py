"""Relocation, price quotes, quarantine and customer merging.

The small hotels and the price changes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest

import sequential as seq
from compare import same_result
from conftest_shared import data_root, duck
from innkeep import AS_OF
from innkeep.operators import consistency, quotes, relocation
from innkeep.sources.tables import Tables
from test_edge_rows import table
from test_properties import TS

TODAY = dt.date(2025, 7, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def clash(a: dict, b: dict) -> bool:
    return a["check_in"] < seq.stay_end(b["check_in"], b["check_out"]) and b["check_in"] < seq.stay_end(a["check_in"], a["check_out"])


def check_relocation(rooms: dict, bookings: dict, found: list) -> int:
    """Who moves is fixed; new rooms have to fit, and no stay may be left with a room free."""
    live = [b for b in bookings.values() if b["status"] in seq.ACTIVE and b["room_id"] in rooms and seq.stay_end(b["check_in"], b["check_out"]) > TODAY]
    held, movers = {}, set()
    for b in sorted(live, key=lambda x: (x["status"] != "checked_in", x["booking_id"])):
        own = held.setdefault(b["room_id"], [])
        if any(clash(b, x) for x in own):
            movers.add(b["booking_id"])
        else:
            own.append(b)
    assert {x.booking_id for x in found} == movers and len(found) == len(movers)

    def kind(room: dict) -> tuple:
        return room["room_type"], room["room_number"].split("-")[0]

    for x in found:
        assert x.room_id == bookings[x.booking_id]["room_id"]
        if x.new_room_id is not None:
            assert kind(rooms[x.new_room_id]) == kind(rooms[x.room_id]) and rooms[x.new_room_id]["status"] != "maintenance"
            assert not any(clash(bookings[x.booking_id], y) for y in held.get(x.new_room_id, []))
            held.setdefault(x.new_room_id, []).append(bookings[x.booking_id])
    for x in found:
        if x.new_room_id is None:
            assert all(r["status"] == "maintenance" or kind(r) != kind(rooms[x.room_id])
                       or any(clash(bookings[x.booking_id], y) for y in held.get(k, [])) for k, r in rooms.items())
    return sum(x.new_room_id is not None for x in found)


@pytest.mark.parametrize("case", range(3))
def test_relocation_in_small_hotels(spark, monkeypatch, case):
    monkeypatch.setattr(relocation, "BLOCK", 2)
    draw = random.Random(case)
    rooms = [{"room_id": k, "room_number": draw.choice(["A-", "A-", "B-", "C"]) + str(k), "room_type": draw.choice(["Suite", "Standard"]), "price": Decimal(1),
              "status": draw.choice(["available", "booked", "maintenance", "dirty"])} for k in range(1, 19)]
    bookings = []
    for k in range(1, 90):
        start = TODAY + dt.timedelta(draw.randint(-3, 9))
        bookings.append({"booking_id": k, "customer_id": 1, "room_id": draw.randint(1, 19), "check_in": start, "status": draw.choice(["booked", "checked_in", "cancelled"]),
                         "check_out": draw.choice([None, *[start + dt.timedelta(draw.randint(-2, 4)) for _ in range(3)]]), "created_at": TS})
    t = Tables(spark, frames={"rooms": table(spark, "rooms", rooms), "bookings": table(spark, "bookings", [*bookings, bookings[3]])})
    result = relocation.relocate_double_bookings(t, AS_OF)
    found = result.outcomes.collect()
    assert check_relocation({r["room_id"]: r for r in rooms}, {b["booking_id"]: b for b in bookings}, found) > 0
    assert {(r.booking_id, r.room_id) for r in result.changed["bookings"].collect()} == {(x.booking_id, x.new_room_id) for x in found if x.new_room_id}


def test_relocation_of_stored_bookings(spark, folder):
    state = seq.State(folder)
    check_relocation(state.rooms, state.bookings, relocation.relocate_double_bookings(Tables(spark, folder), AS_OF).outcomes.collect())


def test_quotes_match_sql(spark, folder):
    ok, columns = same_result(quotes.quoted_price_differences(Tables(spark, folder)), duck(folder), quotes.QUOTED_PRICE_DIFFERENCES_SQL)
    assert ok, columns


def test_price_in_force_when_booked(spark):
    def change(log_id: int, day: int, old: str, new: str, room: int = 1) -> dict:
        return {"log_id": log_id, "action": "UPDATE_ROOM", "target_table": "rooms", "target_id": room, "old_value": old, "new_value": new,
                "created_at": dt.datetime(2025, 1, 1) + dt.timedelta(day), "user_type": "employee"}

    logs = [change(2, 40, '{"price": "200.00"}', '{"price": 300}'), change(1, 10, '{"price": 100}', '{"price": "200.00"}'),
            change(3, 80, '{"price": 300}', '{"price": "much"}'), change(4, 80, "{broken", '{"price": 500.5}'), change(5, 5, '{"status": "x"}', '{"price": 7}', 2)]
    booked = {1: (1, 3), 2: (1, 10), 3: (1, 39), 4: (1, 60), 5: (1, 80), 6: (2, 1), 7: (3, 1)}
    t = Tables(spark, frames={
        "audit_logs": table(spark, "audit_logs", [*logs, logs[0]]),
        "rooms": table(spark, "rooms", [{"room_id": k, "price": Decimal(900)} for k in (1, 2, 3)]),
        "bookings": table(spark, "bookings", [{"booking_id": k, "room_id": r, "created_at": dt.datetime(2025, 1, 1) + dt.timedelta(d), "total_nights": 2}
                                              for k, (r, d) in booked.items()]),
        "invoices": table(spark, "invoices", [{"invoice_id": k, "booking_id": k, "room_amount": Decimal(1000)} for k in booked])})
    found = {x.invoice_id: (x.quoted_price, x.difference) for x in quotes.quoted_price_differences(t).collect()}
    prices = {1: 100, 2: 200, 3: 200, 4: 300, 5: Decimal("500.5"), 6: None, 7: 900}
    assert found == {k: (p, None if p is None else 1000 - 2 * p) for k, p in prices.items()}


def test_quarantine_splits_every_row(spark, folder):
    t = Tables(spark, folder)
    result = consistency.quarantine_orphans(t)
    ok, columns = same_result(result.outcomes, duck(folder), consistency.QUARANTINE_ORPHANS_SQL)
    assert ok, columns
    for name, rows in (("bookings", t.bookings_once), ("booking_services", t.booking_services), ("invoices", t.invoices)):
        assert result.tables[name].count() + result.reports[f"{name}_quarantined"].count() == rows.count()
    assert consistency.quarantine_orphans(t.replace(**result.tables)).outcomes.count() == 0


def test_merged_customers(spark, folder):
    state = seq.State(folder)
    people = sorted(state.customers.values(), key=lambda c: c["customer_id"])
    # A made-up chain of records with missing contacts, and one whose citizen ids disagree.
    top = 10**7
    own = [("x@y.vn", None, None), ("X@y.vn ", "09 1", " "), (" ", "091", "1 2"), ("", "0-91", "12"), ("z@z.vn", None, "5"), ("z@z.vn", "77", "6")]
    made = [{**people[0], "customer_id": top + k, "email": e, "phone": p, "cccd": c} for k, (e, p, c) in enumerate(own, 1)]
    people += made
    stays = [{**next(iter(state.bookings.values())), "booking_id": 10**9 + k, "customer_id": c["customer_id"]} for k, c in enumerate(made)]
    t = Tables(spark, folder)
    t = t.replace(customers=t.customers.unionByName(table(spark, "customers", made)), bookings=t.bookings.unionByName(table(spark, "bookings", [*stays, stays[1]])))
    root = {c["customer_id"]: c["customer_id"] for c in people}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    seen = {}
    for c in people:
        for key in (("e", seq.norm(c["email"])), ("p", re.sub(r"[\s﻿-]", "", c["phone"] or ""))):
            if key[1]:
                a, b = sorted((find(seen.setdefault(key, c["customer_id"])), find(c["customer_id"])))
                root[b] = a
    clusters = {}
    for c in people:
        clusters.setdefault(find(c["customer_id"]), []).append(c)
    held = {}
    for b in [*state.bookings.values(), *stays]:
        held[b["customer_id"]] = held.get(b["customer_id"], 0) + 1
    wanted = set()
    for least, group in clusters.items():
        ids = {re.sub(r"\s", "", c["cccd"] or "") for c in group} - {""}
        for c in group if len(group) > 1 else []:
            k = c["customer_id"]
            wanted.add((k, "conflict", None, 0) if len(ids) > 1 else (k, "kept", least, 0) if k == least else (k, "merged", least, held.get(k, 0)))
    result = consistency.merge_duplicate_customers(t)
    assert {tuple(x) for x in result.outcomes.collect()} == wanted
    assert (top + 6, "conflict", None, 0) in wanted and (top + 4, "merged", top + 1, 1) in wanted
    kept = result.changed["customers"].filter(f"customer_id = {top + 1}").first()
    assert (kept.email, kept.phone, kept.cccd) == ("x@y.vn", "09 1", "1 2")
    assert result.changed["bookings"].count() == sum(x[3] for x in wanted)
