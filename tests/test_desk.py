"""Desk requests of mixed kinds against a replay of them one at a time.

The tables of the random cases are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

import sequential as seq
from conftest_shared import data_root
from innkeep import AS_OF, schemas
from innkeep.operators.desk import KINDS, apply_requests
from innkeep.sources.layers import read_layers, write_layer
from innkeep.sources.tables import Tables, table_path
from test_properties import DAY0, TS, base_tables, write_tables


def check(spark, folder: str, work: str) -> None:
    """Outcomes and stored tables equal those of the replay."""
    state = seq.State(folder)
    stored = len({r["log_id"] for r in seq.load(folder, "audit_logs")})
    result = apply_requests(Tables(spark, folder), AS_OF)
    wanted = seq.desk(state)
    found = {r["seq"]: (r["ok"], r["error_code"]) for r in result.outcomes.collect()}
    assert {k: (v, found.get(k)) for k, v in wanted.items() if found.get(k) != v} == {} and len(found) == len(wanted)

    def after(name: str) -> dict[int, dict]:
        write_layer(result.changed[name], result.removed.get(name), name, f"{work}/{name}")
        rows = read_layers(spark, name, [table_path(folder, name), f"{work}/{name}"]).collect()
        return {r[schemas.KEYS[name]]: r.asDict() for r in rows}

    bookings = after("bookings")
    assert ({k: (r["status"], r["room_id"], r["check_out"]) for k, r in bookings.items()}
            == {k: (r["status"], r["room_id"], r["check_out"]) for k, r in state.bookings.items()})
    assert {k: r["status"] for k, r in after("rooms").items()} == {k: r["status"] for k, r in state.rooms.items()}
    assert {k: r["cccd"] for k, r in after("customers").items()} == {k: r["cccd"] for k, r in state.customers.items()}
    assert ({k: (r["booking_id"], r["total_amount"], r["status"]) for k, r in after("invoices").items()}
            == {k: (r["booking_id"], r["total_amount"], r["status"]) for k, r in state.invoices.items()})
    assert ({k: (r["booking_id"], r["quantity"]) for k, r in after("booking_services").items()}
            == {k: (r["booking_id"], r["quantity"]) for k, r in state.lines.items()})
    audit = result.changed["audit_logs"].toPandas()
    done = {r["seq"] for r in seq.load(folder, "desk_requests") if wanted.get(r["seq"], (False,))[0] and r["kind"] in ("cancel", "pay", "check_out", *KINDS[-3:])}
    assert len(audit) >= len(done) and audit.log_id.is_unique and len(after("audit_logs")) == stored + len(audit)


def random_hotel(draw: random.Random) -> dict:
    """Few rooms and guests, so that requests of all kinds meet."""
    def day() -> dt.date:
        return DAY0 + dt.timedelta(draw.randint(0, 14))

    bookings = []
    for k in range(1, 13):
        start = day()
        bookings.append({"booking_id": k, "customer_id": draw.choice([1, 2, 3, 9]), "room_id": draw.randint(1, 5), "check_in": start,
                         "check_out": draw.choice([None, start + dt.timedelta(draw.randint(-1, 5))]), "total_nights": draw.choice([None, 0, 2, -1]),
                         "status": draw.choice(["booked", "booked", "checked_in", "checked_in", "checked_out", "cancelled"]),
                         "booking_group_id": draw.choice([None, "G1", "G2"]), "created_at": TS})
    customers = [{"customer_id": c, "full_name": f"Guest {c}", "phone": f"090{c}", "country": "Việt Nam", "cccd": draw.choice([None, "", "111"]),
                  "role": "customer", "created_at": TS} for c in (1, 2, 3)]
    money = dict.fromkeys(("room_amount", "service_amount", "total_amount"), Decimal("5.00"))
    invoices = [{"invoice_id": k, "booking_id": draw.randint(1, 13), "status": draw.choice(["paid", "unpaid"]), "created_at": TS, **money} for k in range(1, 7)]
    lines = [{"id": k, "booking_id": draw.randint(1, 13), "service_id": draw.choice([1, 9]), "quantity": draw.choice([None, 0, 2]), "created_at": TS} for k in range(1, 7)]
    requests = []
    for k in range(1, 61):
        guest = draw.randint(1, 3)
        requests.append({
            "seq": k, "kind": draw.choice(KINDS), "received_at": TS, "actor_id": guest, "actor_role": draw.choice(["customer", "Lễ tân", "Lễ tân"]),
            "customer_id": draw.choice([1, 2, None]), "room_ids": draw.choice([None, None, [draw.randint(1, 6) for _ in range(draw.randint(0, 3))]]),
            "room_id": draw.choice([None, *range(1, 6)]), "check_in": draw.choice([None, *[day() for _ in range(6)]]), "check_out": draw.choice([None, day(), day()]),
            "booking_id": draw.choice([*range(1, 13), 99]), "full_name": f"guest {guest} ", "phone": f"090{guest}", "cccd": draw.choice(["111", "222", " ", ""]),
            "group_flag": draw.choice([None, False, True]), "new_check_out": draw.choice([None, day(), day(), day()]), "invoice_id": draw.choice([*range(1, 7), 99]),
            "surcharges": draw.choice([None, {"extra_bed": Decimal("3.00")}]), "service_id": draw.choice([1, 9]), "quantity": draw.choice([None, 0, 3]), "line_id": draw.choice([*range(1, 7), 99])})
    rooms = [draw.choice(["available", "maintenance", "dirty", "cleaning", "inspected", "booked"]) for _ in range(5)]
    return {**base_tables(rooms, [*bookings, bookings[0]], customers), "invoices": invoices, "booking_services": lines, "desk_requests": requests}


@pytest.mark.parametrize("case", range(int(os.environ.get("DESK_CASES", "2"))))
def test_mixed_requests_equal_replay(spark, tmp_path, case):
    check(spark, write_tables(spark, random_hotel(random.Random(case))), str(tmp_path))


def test_stored_requests_equal_replay(spark, tmp_path):
    check(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path))
