"""Booking admission: all-or-nothing requests for one or more rooms, in seq order.

A request fails on the stored stays alone (missing room, maintenance, a
clash with an active stay) or because an earlier *accepted* request holds
one of its rooms for an overlapping night.  The second kind is the
sequential part: if A clashes with B and B with C, the one-at-a-time answer
accepts A and C.

The accepted set is the lexicographically first maximal independent set of
the clash graph, found in rounds (Blelloch, Fineman and Shun, SPAA 2012):
every undecided request with no earlier undecided neighbour is accepted and
its undecided neighbours are rejected.  Neighbours are found through
(room, night) cells -- two proper stays clash exactly when they share a
night of a room -- so a crowded room costs one grouped minimum per cell and
never a list of all request pairs.  Windows whose end is not after their
start share no night; their few clashes are found with a bucketed range
join and kept as explicit edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.availability import range_join
from innkeep.operators.changes import (ChangeSet, keep_keys, materialize, shuffled, update_columns,
                                       with_new_ids)
from innkeep.sources.tables import Tables

GROUP_PREFIX = "GRP-"


def room_nights(rooms: DataFrame) -> DataFrame:
    """(seq, room_id, night) for every night of a proper window."""
    proper = rooms.filter(F.col("w_end") > F.col("w_start"))
    return (proper.select("seq", "room_id",
                          F.explode(F.sequence("w_start", F.date_sub("w_end", 1))).alias("night"))
            .distinct())


def inverted_clashes(rooms: DataFrame) -> DataFrame:
    """Clash edges (a, b) involving a window whose end is not after its start."""
    inv = rooms.filter(F.col("w_end") <= F.col("w_start")).select(
        F.col("seq").alias("a"), "room_id", F.col("w_start").alias("a_s"),
        F.col("w_end").alias("a_e"))
    other = rooms.select(F.col("seq").alias("b"), "room_id", F.col("w_start").alias("b_s"),
                         F.col("w_end").alias("b_e"))
    pairs = range_join(inv, other, "a_s", "a_e", "b_s", "b_e", ["room_id"])
    pairs = pairs.filter(F.col("a") != F.col("b")).select("a", "b", "room_id")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"),
                                          "room_id")).distinct()


def first_fit(cand: DataFrame, cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Accepted seqs of the greedy-in-seq-order selection without clashes.

    ``cand``: seq of the requests taking part.  ``cells``: (seq, cell...) rows;
    two requests clash when they share a cell.  ``edges``: extra clash pairs
    (a, b) in both directions.
    """
    cell_cols = [c for c in cells.columns if c != "seq"]
    cells = materialize(cells.join(shuffled(cand), "seq", "left_semi"))
    edges = materialize(edges.join(shuffled(cand.select(F.col("seq").alias("a"))), "a", "left_semi")
                        .join(shuffled(cand.select(F.col("seq").alias("b"))), "b", "left_semi")
                        .select("a", "b"))
    undecided = materialize(cand.select("seq").distinct())
    accepted = []
    # Each round settles at least the first undecided request.
    while undecided.limit(1).count():
        u_cells = cells.join(shuffled(undecided), "seq", "left_semi")
        cmin = u_cells.groupBy(*cell_cols).agg(F.min("seq").alias("_m"))
        blocked = (u_cells.join(shuffled(cmin), cell_cols).filter(F.col("_m") < F.col("seq"))
                   .select("seq"))
        u_edges = (edges.join(shuffled(undecided.select(F.col("seq").alias("a"))), "a", "left_semi")
                   .join(shuffled(undecided.select(F.col("seq").alias("b"))), "b", "left_semi"))
        blocked = blocked.unionByName(u_edges.filter(F.col("b") < F.col("a"))
                                      .select(F.col("a").alias("seq")))
        new = materialize(undecided.join(shuffled(blocked), "seq", "left_anti"))
        new_cells = cells.join(shuffled(new), "seq", "left_semi").select(*cell_cols).distinct()
        hit = (u_cells.join(shuffled(new_cells), cell_cols, "left_semi").select("seq")
               .unionByName(u_edges.join(shuffled(new.select(F.col("seq").alias("a"))), "a", "left_semi")
                            .select(F.col("b").alias("seq"))))
        undecided = materialize(undecided.join(shuffled(new), "seq", "left_anti")
                                .join(shuffled(hit), "seq", "left_anti"))
        accepted.append(new)
    if not accepted:
        return cand.select("seq").limit(0)
    out = accepted[0]
    for part in accepted[1:]:
        out = out.unionByName(part)
    return out


def admit_bookings(t: Tables, as_of: str) -> ChangeSet:
    """Admit booking requests all-or-nothing, as if applied one at a time."""
    today = F.lit(as_of).cast("date")
    req = t.desk_requests.filter(F.col("kind") == "book")
    rooms_list = F.coalesce(F.col("room_ids"),
                            F.when(F.col("room_id").isNotNull(), F.array(F.col("room_id"))),
                            F.array().cast("array<bigint>"))
    customer = F.when(F.col("actor_role") == E.CUSTOMER_ROLE, F.col("actor_id")) \
        .otherwise(F.col("customer_id"))
    r = req.select("seq", customer.alias("cust"), rooms_list.alias("rooms"), "check_in",
                   "check_out", E.stay_end("check_in", "check_out").alias("w_end"))
    pre_error = E.first_error(
        (F.col("cust").isNull() | (F.col("cust") == 0), "CUSTOMER_ID_MISSING"),
        (F.size("rooms") == 0, "ROOM_IDS_EMPTY"),
        (F.col("check_in").isNull(), "CHECK_IN_MISSING"))
    r = r.withColumn("pre_error", pre_error)
    live = r.filter(F.col("pre_error").isNull())
    pos = live.select("seq", F.posexplode("rooms").alias("pos", "room_id"),
                      F.col("check_in").alias("w_start"), "w_end")
    stored = keep_keys(t.rooms, pos, ["room_id"]).select(
        "room_id", F.col("status").alias("room_status"), F.lit(True).alias("_exists"))
    pos = pos.join(stored, "room_id", "left")
    stays = (keep_keys(t.bookings, pos, ["room_id"]).filter(E.is_active("status"))
             .dropDuplicates(["booking_id"])
             .select("room_id", F.col("check_in").alias("b_in"), E.stay_end().alias("b_end")))
    clash = (range_join(pos.select("seq", "pos", "room_id", "w_start", "w_end"), stays,
                        "w_start", "w_end", "b_in", "b_end", ["room_id"])
             .select("seq", "pos").distinct().select("seq", "pos", F.lit(True).alias("_stored_clash")))
    pos = materialize(pos.join(clash, ["seq", "pos"], "left"))
    static = (F.when(~F.coalesce(F.col("_exists"), F.lit(False)), F.lit(1))
              .when(F.col("room_status") == "maintenance", F.lit(2))
              .when(F.coalesce(F.col("_stored_clash"), F.lit(False)), F.lit(3)))
    pos = pos.withColumn("static", static)
    first_static = (pos.filter(F.col("static").isNotNull()).groupBy("seq")
                    .agg(F.min(F.struct("pos", "static")).alias("fs")))
    room_rows = pos.select("seq", "room_id", "w_start", "w_end").distinct()
    cells = materialize(room_nights(room_rows))
    edges = materialize(inverted_clashes(room_rows))
    cand = live.select("seq").join(first_static, "seq", "left_anti")
    accepted = materialize(first_fit(cand, cells, edges))

    # The first room, in list order, that clashes with an earlier accepted request.
    acc_cells = cells.join(accepted, "seq", "left_semi").select(
        F.col("seq").alias("acc_seq"), "room_id", "night")
    batch_hit = (cells.join(acc_cells, ["room_id", "night"])
                 .filter(F.col("acc_seq") < F.col("seq")).select("seq", "room_id"))
    acc_edges = edges.join(accepted.select(F.col("seq").alias("b")), "b", "left_semi") \
        .filter(F.col("b") < F.col("a")).select(F.col("a").alias("seq"), "room_id")
    batch_hit = batch_hit.unionByName(acc_edges).distinct()
    first_batch = (pos.select("seq", "pos", "room_id").join(batch_hit, ["seq", "room_id"])
                   .groupBy("seq").agg(F.min("pos").alias("batch_pos")))
    codes = {1: "ROOM_NOT_FOUND", 2: "ROOM_MAINTENANCE", 3: "ROOM_OVERLAP"}
    static_code = F.when(F.col("fs.static") == 1, F.lit(codes[1])) \
        .when(F.col("fs.static") == 2, F.lit(codes[2])).when(F.col("fs.static") == 3,
                                                              F.lit(codes[3]))
    v = (r.join(first_static, "seq", "left").join(first_batch, "seq", "left")
         .join(accepted.withColumn("_acc", F.lit(True)), "seq", "left"))
    use_static = F.col("fs").isNotNull() & (F.col("batch_pos").isNull()
                                            | (F.col("fs.pos") <= F.col("batch_pos")))
    error = (F.when(F.col("pre_error").isNotNull(), F.col("pre_error"))
             .when(use_static, static_code)
             .when(~F.coalesce(F.col("_acc"), F.lit(False)), F.lit("ROOM_OVERLAP")))
    v = v.withColumn("error_code", error)
    ok = F.col("error_code").isNull()
    outcomes = v.select("seq", ok.alias("ok"), "error_code",
                        F.when(ok, F.size("rooms")).otherwise(F.lit(0)).cast("int")
                        .alias("rooms_booked"))
    # New booking rows, one per listed room, under new ids in (seq, position) order.
    new = (v.filter(ok).select("seq", "cust", "check_in", "check_out",
                               F.size("rooms").alias("n_rooms"),
                               F.posexplode("rooms").alias("pos", "room_id")))
    new = with_new_ids(new, t.bookings, "booking_id", ["seq", "pos"])
    first_id = new.groupBy("seq").agg(F.min("booking_id").alias("_first"))
    nights = F.when(F.col("check_out").isNotNull(), E.nights_or_one("check_in", "check_out"))
    new = (new.join(first_id, "seq")
           .select("booking_id", F.col("cust").alias("customer_id"), "room_id", "check_in",
                   "check_out", nights.cast("int").alias("total_nights"),
                   F.lit("booked").alias("status"),
                   F.when(F.col("n_rooms") >= 2, F.concat(F.lit(GROUP_PREFIX),
                                                          F.col("_first").cast("string")))
                   .alias("booking_group_id"),
                   F.lit(as_of).cast("timestamp_ntz").alias("created_at")))
    new = materialize(new)
    bookings = t.bookings.unionByName(new)
    covering = new.filter((F.col("check_in") <= today)
                          & (F.col("check_out").isNull() | (F.col("check_out") > today)))
    rooms = update_columns(t.rooms, covering.select("room_id", F.lit("booked").alias("status"))
                           .distinct(), "room_id", ["status"])
    return ChangeSet(outcomes, {"bookings": bookings, "rooms": rooms})
