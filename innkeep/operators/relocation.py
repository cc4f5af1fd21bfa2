"""Move double-booked stays to free rooms of the same type and property.

The stays that keep their rooms are found as admitted bookings are: in rounds
over (room, night) cells.  The others look for a room in rounds, too: each
proposes one room that is free on all its nights, and of those that propose the
same room and overlap, the first gets it.  Rounds end when no stay without a
room has a free one left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.admission import first_fit, inverted_clashes, room_nights
from innkeep.operators.availability import range_join
from innkeep.operators.changes import ChangeSet, materialize, shuffled
from innkeep.sources.tables import Tables

#: Rooms of one type and property that are looked at together, about.
BLOCK = 512
KIND = ["room_type", "property"]


def _keepers(stays: DataFrame) -> DataFrame:
    """``seq`` of the stays that no earlier one keeps from their room."""
    return materialize(first_fit(stays.select("seq"), room_nights(stays), inverted_clashes(stays)))


def _busy(waiting: DataFrame, held: DataFrame) -> DataFrame:
    """For each stay and block of rooms of its kind, the rooms held on one of its nights.

    ``held`` are the stays that have a room, with its kind and block.
    """
    nights = room_nights(held).join(shuffled(held.select("room_id", *KIND, "block").distinct()), "room_id")
    taken = nights.groupBy(*KIND, "block", "night").agg(F.collect_set("room_id").alias("taken"))
    asked = waiting.filter("w_end > w_start").select("seq", *KIND, F.explode(F.sequence("w_start", F.date_sub("w_end", 1))).alias("night"))
    proper = asked.join(shuffled(taken), [*KIND, "night"]).select("seq", "block", F.explode("taken").alias("room_id"))
    # Stays that end before they start have no nights of their own.
    other = held.select(*KIND, "block", "room_id", F.col("w_start").alias("h_start"), F.col("w_end").alias("h_end"))
    odd = [range_join(a, b, "w_start", "w_end", "h_start", "h_end", KIND).select("seq", "block", "room_id")
           for a, b in ((waiting.filter("w_end <= w_start"), other), (waiting.filter("w_end > w_start"), other.filter("h_end <= h_start")))]
    return reduce(DataFrame.unionByName, [proper, *odd]).groupBy("seq", "block").agg(F.collect_set("room_id").alias("busy"))


def relocate_double_bookings(t: Tables, as_of: str) -> ChangeSet:
    """Decide which of the clashing stays keep their room, and find rooms for the others.

    Guests who are in the house come first, then earlier bookings.  Stays that
    ended by ``as_of`` and those without a stored room are left alone.  A stay
    keeps its old room, without a new one, if none is free in the end.
    """
    of = F.regexp_extract("room_number", "^[^-]*", 0)
    rooms = t.rooms.select("room_id", "room_type", of.alias("property"), "status")
    sizes = rooms.groupBy(*KIND).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    rooms = materialize(rooms.join(sizes, KIND).withColumn("block", F.pmod(F.xxhash64("room_id"), "blocks")).drop("blocks"))
    # Guests in the house get numbers below all others.
    order: Column = F.when(F.col("status") == "checked_in", F.col("booking_id") - F.lit(1 << 62)).otherwise(F.col("booking_id"))
    stays = materialize(t.bookings_once.filter(E.is_active() & (E.stay_end() > F.lit(as_of).cast("date"))).select(
        order.alias("seq"), "booking_id", "room_id", F.col("check_in").alias("w_start"), E.stay_end().alias("w_end"))
        .join(shuffled(rooms.drop("status")), "room_id"))
    kept = _keepers(stays)
    held = stays.join(shuffled(kept), "seq", "left_semi").drop("booking_id")
    movers = materialize(stays.join(shuffled(kept), "seq", "left_anti"))
    usable = materialize(rooms.filter("status != 'maintenance'").groupBy(*KIND, "block").agg(F.collect_set("room_id").alias("rooms")))
    waiting, moved, turn = movers.drop("room_id", "block"), [], 0
    while True:
        free = (waiting.join(usable, KIND).join(shuffled(_busy(waiting, held)), ["seq", "block"], "left")
                .withColumn("free", F.array_sort(F.array_except("rooms", F.coalesce("busy", F.array().cast("array<bigint>"))))).filter("size(free) > 0"))
        chance = F.xxhash64("seq", "block", F.lit(turn))
        choice = F.element_at("free", (F.pmod(chance, F.size("free")) + 1).cast("int"))
        asked = materialize(free.groupBy("seq").agg(F.min_by(F.struct("block", choice.alias("room_id")), chance).alias("c"))
                            .select("seq", "c.*").join(shuffled(waiting), "seq"))
        if not asked.limit(1).count():
            break
        placed = materialize(asked.join(shuffled(_keepers(asked)), "seq", "left_semi"))
        moved.append(placed.select("seq", F.col("room_id").alias("new_room_id")))
        held = materialize(held.unionByName(placed.select(*held.columns)))
        # A stay without a free room now won't find one later.
        waiting = materialize(asked.select(*waiting.columns).join(shuffled(placed), "seq", "left_anti"))
        turn += 1
    new = reduce(DataFrame.unionByName, moved) if moved else movers.select("seq", F.col("room_id").alias("new_room_id")).limit(0)
    outcomes = materialize(movers.join(shuffled(new), "seq", "left").select("booking_id", "room_id", "new_room_id"))
    changed = t.bookings.join(shuffled(outcomes.filter("new_room_id is not null").select("booking_id", "new_room_id")), "booking_id").withColumn(
        "room_id", F.col("new_room_id")).select(*t.bookings.columns).dropDuplicates(["booking_id"])
    return ChangeSet(outcomes, changed={"bookings": changed})
