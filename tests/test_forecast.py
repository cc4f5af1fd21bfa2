"""The demand forecast against a plain count and against what was booked in the end."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import sequential as seq
from conftest_shared import data_root
from innkeep import AS_OF
from innkeep.operators.estimates import room_demand_forecast
from innkeep.sources.tables import Tables

TODAY = dt.date(2025, 7, 1)


def plain(state: seq.State, first: int, last: int, until: dt.datetime) -> Counter:
    """Stays by night, room type and days booked ahead."""
    found: Counter = Counter()
    for b in state.bookings.values():
        if b["status"] != "cancelled" and b["created_at"] < until and b["room_id"] in state.rooms:
            for k in range(max(first, (b["check_in"] - TODAY).days), min(last, (seq.stay_end(b["check_in"], b["check_out"]) - TODAY).days)):
                night = TODAY + dt.timedelta(k)
                found[night, state.rooms[b["room_id"]]["room_type"], max(0, (night - b["created_at"].date()).days)] += 1
    return found


def test_forecast_equals_plain_count_and_beats_the_books(spark):
    folder = os.path.join(data_root(), "sf0.01")
    state, t = seq.State(folder), Tables(spark, folder)
    found = {(x.night, x.room_type): (x.on_books, x.forecast) for x in room_demand_forecast(t, AS_OF).collect()}
    midnight = dt.datetime(2025, 7, 1)
    books, curve, final = Counter(), Counter(), Counter()
    for (night, kind, _), n in plain(state, 0, 90, midnight).items():
        books[night, kind] += n
    for (_, kind, lead), n in plain(state, -365, 0, midnight).items():
        curve[kind, lead] += n
    for (night, kind, _), n in plain(state, 0, 90, dt.datetime.max).items():
        final[night, kind] += n
    kinds = {r["room_type"] for r in state.rooms.values()}
    assert set(found) == {(TODAY + dt.timedelta(k), kind) for k in range(90) for kind in kinds}
    for (night, kind), (on_books, forecast) in found.items():
        to_come = sum(curve[kind, lead] for lead in range((night - TODAY).days + 1)) / 365
        assert on_books == books[night, kind] and abs(forecast - on_books - to_come) < 1e-6
    assert sum(abs(f - final[k]) for k, (_, f) in found.items()) < sum(abs(b - final[k]) for k, (b, _) in found.items())
    # Bookings that come later change nothing.
    before = t.replace(bookings=t.bookings.filter("created_at < timestamp_ntz'2025-07-01'"))
    assert {(x.night, x.room_type): (x.on_books, x.forecast) for x in room_demand_forecast(before, AS_OF).collect()} == found


def test_forecast_without_bookings(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    rows = room_demand_forecast(t.replace(bookings=t.bookings.limit(0)), AS_OF).collect()
    assert rows and all((x.on_books, x.forecast) == (0, 0.0) for x in rows)
