"""Desk requests as batch jobs: book, check in, check out, cancel, extend,
pay, housekeeping and service charges.

Each job reads the requests of one kind from ``desk_requests`` and returns a
``ChangeSet`` equal to applying them one at a time in ``seq`` order.  The
per-request verdict frame is checkpointed once, because the outcomes, the
changed tables and the audit rows all derive from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.availability import range_join
from innkeep.operators.billing import service_amounts
from innkeep.operators.changes import (ChangeSet, audit_rows, keep_keys, materialize,
                                       ordered_flips, running_max_before, update_columns,
                                       with_new_ids)
from innkeep.schemas import MONEY, SUM_MONEY
from innkeep.sources.tables import Tables


# Requests on one target are ordered within ranges of this many seq numbers.
SEQ_BUCKET = 4096


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _requests(t: Tables, *kinds: str) -> DataFrame:
    return t.desk_requests.filter(F.col("kind").isin(*kinds))


def touched(t: Tables, keys: DataFrame, key: str = "booking_id") -> DataFrame:
    """Bookings (one row each) whose ``key`` is named by ``keys``.

    A day's requests touch few stays, so the stored table is filtered by a
    semi join before anything is shuffled.
    """
    return materialize(keep_keys(t.bookings, keys, [key]).dropDuplicates(["booking_id"]))


def with_group_members(t: Tables, stays: DataFrame) -> DataFrame:
    """``stays`` plus every other booking of their groups (one row each)."""
    groups = stays.select("booking_group_id")
    members = keep_keys(t.bookings, groups, ["booking_group_id"])
    return materialize(members.unionByName(stays.select(*t.bookings.columns))
                       .dropDuplicates(["booking_id"]))


def found_bookings(t: Tables, ids: DataFrame) -> DataFrame:
    """The named bookings whose customer and room both exist, with guest and room fields."""
    b = touched(t, ids)
    c = keep_keys(t.customers, b, ["customer_id"]).select(
        "customer_id", F.col("full_name").alias("c_name"), F.col("phone").alias("c_phone"),
        F.col("cccd").alias("c_cccd"))
    r = keep_keys(t.rooms, b, ["room_id"]).select(
        "room_id", F.col("price").alias("room_price"), F.col("status").alias("room_status"))
    return b.join(c, "customer_id").join(r, "room_id")


def _json(**fields: Column) -> Column:
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]))


def _bool(c) -> Column:
    return F.coalesce(c, F.lit(False))


def _set_room_status(t: Tables, rooms_with_status: DataFrame) -> DataFrame:
    """rooms with ``status`` replaced for the (room_id, status) rows given (one per room)."""
    return update_columns(t.rooms, rooms_with_status, "room_id", ["status"])


# ---------------------------------------------------------------------------
# cancel
# ---------------------------------------------------------------------------

def cancel_bookings(t: Tables, as_of: str) -> ChangeSet:
    """Cancel booked stays; the room becomes available; one audit row each."""
    req = _requests(t, "cancel").select("seq", "booking_id", "actor_id", "actor_role",
                                        "ip_address")
    fb = found_bookings(t, req).select("booking_id", "customer_id", "room_id", "status")
    r = req.join(fb.withColumn("_found", F.lit(True)), "booking_id", "left")
    found = _bool(F.col("_found"))
    forbidden = ((F.col("actor_role") == E.CUSTOMER_ROLE)
                 & (F.col("actor_id").isNull() | (F.col("customer_id") != F.col("actor_id"))))
    r = r.withColumn("found", found).withColumn("forbidden", _bool(forbidden))
    r = r.withColumn("eligible", F.col("found") & ~F.col("forbidden"))
    units = fb.select("booking_id", (F.col("status") == "booked").alias("orig_ok"))
    v, _ = ordered_flips(r, units, "booking_id")
    v = materialize(v.withColumn("error_code", E.first_error(
        (~F.col("found"), "BOOKING_NOT_FOUND"), (F.col("forbidden"), "FORBIDDEN"),
        (~F.col("state_ok"), "INVALID_STATUS"))))
    done = v.filter("success")
    bookings = update_columns(t.bookings, done.select(
        "booking_id", F.lit("cancelled").alias("status")), "booking_id", ["status"])
    rooms = _set_room_status(t, done.select("room_id", F.lit("available").alias("status"))
                             .dropDuplicates(["room_id"]))
    audit = audit_rows(t, done, "CANCEL_BOOKING", "bookings", "booking_id",
                       _json(status=F.lit("booked")), _json(status=F.lit("cancelled")), as_of)
    outcomes = v.select("seq", F.col("success").alias("ok"), "error_code")
    return ChangeSet(outcomes, {"bookings": bookings, "rooms": rooms}, audit)


# ---------------------------------------------------------------------------
# pay
# ---------------------------------------------------------------------------

def pay_invoices(t: Tables, as_of: str) -> ChangeSet:
    """Mark invoices paid, or every unpaid invoice of the booking's group."""
    paid_at = F.lit(as_of).cast("timestamp_ntz")
    req = _requests(t, "pay").select("seq", "invoice_id", F.col("group_flag").alias("flag"),
                                     "payment_method", "actor_id", "actor_role", "ip_address")
    asked = keep_keys(t.invoices, req, ["invoice_id"])
    stays = with_group_members(t, touched(t, asked))
    inv_b = materialize(
        keep_keys(t.invoices, stays, ["booking_id"]).select("invoice_id", "booking_id", "status")
        .join(stays.select("booking_id", "customer_id", "room_id", "booking_group_id"),
              "booking_id"))
    found = (inv_b.join(keep_keys(t.customers, inv_b, ["customer_id"]).select("customer_id"),
                        "customer_id", "left_semi")
             .join(keep_keys(t.rooms, inv_b, ["room_id"]).select("room_id"), "room_id",
                   "left_semi")
             .select("invoice_id", "booking_group_id", F.lit(True).alias("_found")))
    r = req.join(found, "invoice_id", "left").withColumn("eligible", _bool(F.col("_found")))
    units = inv_b.select("invoice_id", "booking_group_id",
                         (F.col("status") != "paid").alias("orig_ok"))
    v, u = ordered_flips(r, units, "invoice_id", "booking_group_id")
    method = F.when(E.blank("payment_method"), F.lit("cash")).otherwise(F.col("payment_method"))
    v = materialize(v.withColumn("method", method).withColumn("error_code", E.first_error(
        (~F.col("eligible"), "INVOICE_NOT_FOUND"), (~F.col("state_ok"), "INVOICE_ALREADY_PAID"))))
    flips = (u.filter(F.col("flip_seq").isNotNull()).select("invoice_id", "flip_seq")
             .join(v.filter("success").select(F.col("seq").alias("flip_seq"), "method",
                                              "actor_id", "actor_role", "ip_address"),
                   "flip_seq"))
    flips = materialize(flips)
    counts = flips.groupBy(F.col("flip_seq").alias("seq")).agg(
        F.count(F.lit(1)).cast("int").alias("invoices_paid"))
    invoices = update_columns(
        t.invoices, flips.select("invoice_id", F.lit("paid").alias("status"),
                                 F.col("method").alias("payment_method"),
                                 paid_at.alias("paid_at")),
        "invoice_id", ["status", "payment_method", "paid_at"])
    audit = audit_rows(t, flips, "PAY_INVOICE", "invoices", "invoice_id",
                       _json(status=F.lit("unpaid")),
                       _json(status=F.lit("paid"), payment_method=F.col("method")), as_of,
                       ["flip_seq", "invoice_id"])
    outcomes = (v.join(counts, "seq", "left")
                .select("seq", F.col("success").alias("ok"), "error_code",
                        F.when(F.col("success"), F.coalesce("invoices_paid", F.lit(0)))
                        .otherwise(F.lit(0)).cast("int").alias("invoices_paid")))
    return ChangeSet(outcomes, {"invoices": invoices}, audit)


# ---------------------------------------------------------------------------
# check in
# ---------------------------------------------------------------------------

def check_in_guests(t: Tables, as_of: str) -> ChangeSet:
    """Check guests in after matching name, phone and citizen id.

    A customer's citizen id can be filled by their first successful
    check-in, which later requests must then match.  The verdicts are
    resolved with the ordered-flip rule, the fill is read off them, and the
    two are repeated until the fills no longer change (each repeat settles
    every request up to the next fill).
    """
    req = _requests(t, "check_in").select("seq", "booking_id", "full_name", "phone", "cccd",
                                          F.col("group_flag").alias("flag"))
    fb = found_bookings(t, req).select("booking_id", "customer_id", "booking_group_id",
                                       "c_name", "c_phone", "c_cccd")
    r = req.join(fb.withColumn("found", F.lit(True)), "booking_id", "left")
    r = r.withColumn("found", _bool(F.col("found")))
    r = (r.withColumn("incomplete", E.blank("full_name") | E.blank("phone") | E.blank("cccd"))
         .withColumn("name_mm", E.norm_text("c_name") != E.norm_text("full_name"))
         .withColumn("phone_mm", E.norm_text("c_phone") != E.norm_text("phone"))
         .withColumn("has_cccd0", F.col("c_cccd").isNotNull() & (F.col("c_cccd") != ""))
         .withColumn("cccd_key", E.norm_text("cccd"))
         .withColumn("fill_value", E.ws_trim("cccd")))
    r = materialize(r)
    stays = with_group_members(t, touched(t, req))
    # Every member of a group moves, also one whose room is no longer stored.
    units = materialize(stays.select("booking_id", "room_id", "booking_group_id",
                                     (F.col("status") == "booked").alias("orig_ok")))
    fills = None
    v = u = None
    while True:
        cur = r
        if fills is not None:
            cur = cur.join(fills, "customer_id", "left")
        else:
            cur = cur.withColumn("s1", F.lit(None).cast("bigint")).withColumn(
                "s1_key", _null_str())
        stored_mm = F.col("has_cccd0") & (E.norm_text("c_cccd") != F.col("cccd_key"))
        fill_mm = (~F.col("has_cccd0") & F.col("s1").isNotNull() & (F.col("seq") > F.col("s1"))
                   & (F.col("s1_key") != F.col("cccd_key")))
        cur = cur.withColumn("cccd_mm", stored_mm | fill_mm).withColumn(
            "eligible", F.col("found") & ~F.col("incomplete") & ~F.col("name_mm")
            & ~F.col("phone_mm") & ~F.col("cccd_mm"))
        v, u = ordered_flips(cur.drop("s1", "s1_key"), units.drop("room_id"), "booking_id",
                             "booking_group_id")
        v = materialize(v)
        new_fills = (v.filter(F.col("success") & ~F.col("has_cccd0") & (F.col("fill_value") != ""))
                     .groupBy("customer_id")
                     .agg(F.min("seq").alias("s1"), F.min_by("cccd_key", "seq").alias("s1_key"),
                          F.min_by("fill_value", "seq").alias("s1_value")))
        new_fills = materialize(new_fills)
        if fills is not None and _same_rows(fills, new_fills, ["customer_id", "s1"]):
            break
        fills = new_fills
    v = v.withColumn("error_code", E.first_error(
        (~F.col("found"), "BOOKING_NOT_FOUND"), (~F.col("state_ok"), "INVALID_STATUS"),
        (F.col("incomplete"), "INCOMPLETE_INFO"), (F.col("name_mm"), "NAME_MISMATCH"),
        (F.col("phone_mm"), "PHONE_MISMATCH"), (F.col("cccd_mm"), "CCCD_MISMATCH")))
    v = materialize(v)
    flipped = materialize(u.filter(F.col("flip_seq").isNotNull()))
    counts = flipped.groupBy(F.col("flip_seq").alias("seq")).agg(
        F.count(F.lit(1)).cast("int").alias("bookings_checked_in"))
    bookings = update_columns(t.bookings, flipped.select(
        "booking_id", F.lit("checked_in").alias("status")), "booking_id", ["status"])
    moved_rooms = (units.select("booking_id", "room_id")
                   .join(flipped.select("booking_id"), "booking_id")
                   .select("room_id", F.lit("checked_in").alias("status")).distinct())
    rooms = _set_room_status(t, moved_rooms)
    # A whitespace-only id still fills the column with an empty string.
    any_fill = (v.filter(F.col("success") & ~F.col("has_cccd0"))
                .groupBy("customer_id").agg(F.min_by("fill_value", "seq").alias("first_fill")))
    cust_fill = (any_fill.join(fills.select("customer_id", "s1_value"), "customer_id", "left")
                 .select("customer_id", F.coalesce("s1_value", "first_fill").alias("cccd")))
    customers = update_columns(t.customers, cust_fill, "customer_id", ["cccd"])
    outcomes = (v.join(counts, "seq", "left")
                .select("seq", F.col("success").alias("ok"), "error_code",
                        F.when(F.col("success"), F.coalesce("bookings_checked_in", F.lit(0)))
                        .otherwise(F.lit(0)).cast("int").alias("bookings_checked_in")))
    return ChangeSet(outcomes, {"bookings": bookings, "rooms": rooms, "customers": customers})


def _same_rows(a: DataFrame, b: DataFrame, cols: list[str]) -> bool:
    x, y = a.select(*cols), b.select(*cols)
    return x.exceptAll(y).limit(1).count() == 0 and y.exceptAll(x).limit(1).count() == 0


# ---------------------------------------------------------------------------
# check out
# ---------------------------------------------------------------------------

SURCHARGE_FIELDS = ["checkin_early", "checkout_late", "extra_people", "extra_bed"]


def bill_nights(as_of: str) -> Column:
    """Stored nights, even negative ones; if null or 0, max(1, days to check-out or to ``as_of``)."""
    end = F.coalesce(F.col("check_out"), F.lit(as_of).cast("date"))
    fresh = F.greatest(F.lit(1), F.datediff(end, F.col("check_in")))
    return F.when(F.col("total_nights") != 0, F.col("total_nights")).otherwise(fresh).cast("int")


INVOICE_AMOUNT_COLUMNS = ["room_amount", "service_amount", "total_amount",
                          "surcharge_checkin_early", "surcharge_checkout_late",
                          "surcharge_extra_people", "surcharge_extra_bed",
                          "surcharge_description"]


def upsert_invoices(t: Tables, amounts: DataFrame, as_of: str, order_cols: list[str]
                    ) -> DataFrame:
    """The invoices table after upserting ``amounts`` (one row per booking_id).

    A booking that already has invoices gets their amounts and surcharges
    replaced, keeping id, status and payment fields; any other booking gets a
    new unpaid invoice created at ``as_of``, with ids in ``order_cols`` order.
    """
    created = F.lit(as_of).cast("timestamp_ntz")
    updated = update_columns(t.invoices, amounts, "booking_id", INVOICE_AMOUNT_COLUMNS)
    invoiced = keep_keys(t.invoices, amounts, ["booking_id"]).select("booking_id")
    fresh = amounts.join(invoiced, "booking_id", "left_anti")
    fresh = with_new_ids(fresh, t.invoices, "invoice_id", order_cols)
    fresh = fresh.select(
        "invoice_id", "booking_id", "room_amount", "service_amount", "total_amount",
        F.lit("unpaid").alias("status"), "surcharge_checkin_early", "surcharge_checkout_late",
        "surcharge_extra_people", "surcharge_extra_bed", "surcharge_description",
        F.lit(None).cast("string").alias("payment_method"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"), created.alias("created_at"))
    return updated.unionByName(fresh)


def check_out_billing(t: Tables, as_of: str) -> ChangeSet:
    """Check out stays or whole groups and bill each at current prices."""
    sur = [F.coalesce(F.col("surcharges")[f], F.lit(0)).cast(MONEY).alias(f"s_{f}")
           for f in SURCHARGE_FIELDS]
    req = _requests(t, "check_out").select(
        "seq", "booking_id", F.col("group_flag").alias("flag"), *sur,
        F.coalesce(F.col("surcharges")["description"], F.lit("")).alias("s_description"),
        "actor_id", "actor_role", "ip_address")
    fb = found_bookings(t, req).select("booking_id", "booking_group_id")
    r = (req.join(fb.withColumn("_found", F.lit(True)), "booking_id", "left")
         .withColumn("eligible", _bool(F.col("_found"))))
    members = with_group_members(t, touched(t, req))
    stays = materialize(members.join(
        keep_keys(t.rooms, members, ["room_id"]).select("room_id",
                                                        F.col("price").alias("room_price")),
        "room_id"))
    units = stays.select("booking_id", "booking_group_id",
                         (F.col("status") == "checked_in").alias("orig_ok"))
    v, u = ordered_flips(r, units, "booking_id", "booking_group_id")
    v = materialize(v.withColumn("error_code", E.first_error(
        (~F.col("eligible"), "BOOKING_NOT_FOUND"), (~F.col("state_ok"), "INVALID_STATUS"))))
    billed = (u.filter(F.col("flip_seq").isNotNull()).select("booking_id", "flip_seq")
              .join(stays.select("booking_id", "room_id", "check_in", "check_out",
                                 "total_nights", "room_price"), "booking_id")
              .join(v.filter("success").select(F.col("seq").alias("flip_seq"),
                                               *[f"s_{f}" for f in SURCHARGE_FIELDS],
                                               "s_description", "actor_id", "actor_role",
                                               "ip_address"), "flip_seq"))
    services = service_amounts(t, billed)
    surcharge_sum = sum((F.col(f"s_{f}") for f in SURCHARGE_FIELDS[1:]),
                        F.col(f"s_{SURCHARGE_FIELDS[0]}"))
    billed = (billed.join(services, "booking_id", "left")
              .withColumn("nights", bill_nights(as_of))
              .withColumn("room_amount", (F.col("nights") * F.col("room_price")).cast(MONEY))
              .withColumn("service_amount",
                          F.coalesce("service_amount", F.lit(0)).cast(MONEY))
              .withColumn("total_amount", (F.col("room_amount") + F.col("service_amount")
                                           + surcharge_sum).cast(MONEY)))
    billed = materialize(billed)
    per_req = billed.groupBy(F.col("flip_seq").alias("seq")).agg(
        F.count(F.lit(1)).cast("int").alias("invoices"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total"))
    outcomes = (v.join(per_req, "seq", "left")
                .select("seq", F.col("success").alias("ok"), "error_code",
                        F.when(F.col("success"), F.coalesce("invoices", F.lit(0)))
                        .otherwise(F.lit(0)).cast("int").alias("invoices"),
                        F.when(F.col("success"), F.col("total")).cast(SUM_MONEY).alias("total")))
    amounts = billed.select(
        "booking_id", "room_amount", "service_amount", "total_amount",
        F.col("s_checkin_early").alias("surcharge_checkin_early"),
        F.col("s_checkout_late").alias("surcharge_checkout_late"),
        F.col("s_extra_people").alias("surcharge_extra_people"),
        F.col("s_extra_bed").alias("surcharge_extra_bed"),
        F.col("s_description").alias("surcharge_description"), "flip_seq")
    invoices = upsert_invoices(t, amounts, as_of, ["flip_seq", "booking_id"])
    bookings = update_columns(t.bookings, billed.select(
        "booking_id", F.lit("checked_out").alias("status"),
        F.col("nights").alias("total_nights")), "booking_id", ["status", "total_nights"])
    rooms = _set_room_status(t, billed.select("room_id", F.lit("dirty").alias("status"))
                             .distinct())
    new_value = _json(status=F.lit("checked_out"), surcharges=F.struct(
        *[F.col(f"s_{f}").alias(f) for f in SURCHARGE_FIELDS]))
    audit = audit_rows(t, billed, "CHECK_OUT_BOOKING", "bookings", "booking_id",
                       _json(status=F.lit("checked_in")), new_value, as_of,
                       ["flip_seq", "booking_id"])
    return ChangeSet(outcomes, {"invoices": invoices, "bookings": bookings, "rooms": rooms},
                     audit)


# ---------------------------------------------------------------------------
# extend
# ---------------------------------------------------------------------------

def extend_bookings(t: Tables, as_of: str, strict: bool = False) -> ChangeSet:
    """Move the end of active stays later unless another active stay holds the room.

    An extension of one stay can make a later request on a neighbouring stay
    clash, so the verdicts are found by repeated rounds: each round takes the
    successes of the previous one as the earlier changes, and the rounds stop
    when the successes repeat.  Round k settles at least the first k
    requests, and the fixed point is the one-at-a-time result.  With
    ``strict`` an open-ended stay is checked from its one-day end instead of
    never clashing.
    """
    req = _requests(t, "extend").select("seq", "booking_id", "new_check_out", "actor_id",
                                        "actor_role")
    fb = found_bookings(t, req).select("booking_id", "room_id", "customer_id", "check_in",
                                       "check_out", "status")
    r = req.join(fb.withColumn("found", F.lit(True)), "booking_id", "left")
    forbidden = ((F.col("actor_role") == E.CUSTOMER_ROLE)
                 & (F.col("actor_id").isNull() | (F.col("customer_id") != F.col("actor_id"))))
    r = (r.withColumn("found", _bool(F.col("found")))
         .withColumn("static_error", E.first_error(
             (F.col("new_check_out").isNull(), "CHECK_OUT_MISSING"),
             (~F.col("found"), "BOOKING_NOT_FOUND"),
             (~E.is_active("status"), "INVALID_STATUS"),
             (forbidden, "FORBIDDEN"),
             (F.col("new_check_out") <= F.col("check_in"), "CHECK_OUT_BEFORE_CHECK_IN")))
         .withColumn("lower_end", E.stay_end()))
    r = materialize(r)
    live = r.filter(F.col("static_error").isNull() & (F.col("new_check_out") > F.col("lower_end")))
    # Every other active stay of the room that could clash with some outcome.
    asked = req.groupBy("booking_id").agg(F.max("new_check_out").alias("_asked"))
    neighbours = (keep_keys(t.bookings, fb, ["room_id"]).filter(E.is_active("status"))
                  .dropDuplicates(["booking_id"]))
    others = (neighbours.join(asked, "booking_id", "left")
              .select(F.col("booking_id").alias("o_id"), "room_id",
                      F.col("check_in").alias("o_in"), E.stay_end().alias("o_end0"),
                      F.greatest(E.stay_end(), F.coalesce("_asked", E.stay_end()))
                      .alias("o_end_max")))
    pairs = range_join(live.select("seq", "booking_id", "room_id", "lower_end", "new_check_out"),
                       others, "lower_end", "new_check_out", "o_in", "o_end_max", ["room_id"])
    pairs = materialize(pairs.filter(F.col("o_id") != F.col("booking_id"))
                        .select("seq", "o_id", "o_end0"))
    prev = None
    while True:
        cur = r if prev is None else r.join(prev.select("seq", F.lit(True).alias("_won")),
                                           "seq", "left")
        if prev is None:
            cur = cur.withColumn("_won", F.lit(False))
        cur = running_max_before(cur, "booking_id", "seq", F.floor(F.col("seq") / SEQ_BUCKET),
                                 F.when(_bool(F.col("_won")), F.col("new_check_out")), "_last_won")
        cur = cur.withColumn("cur_out", F.coalesce("_last_won", "check_out")).drop("_last_won")
        clash_end = pairs
        if prev is not None:
            later = (pairs.join(prev.select(F.col("seq").alias("p_seq"),
                                            F.col("booking_id").alias("o_id"),
                                            F.col("new_check_out").alias("p_out")), "o_id")
                     .filter(F.col("p_seq") < F.col("seq"))
                     .groupBy("seq", "o_id").agg(F.max("p_out").alias("p_out")))
            clash_end = pairs.join(later, ["seq", "o_id"], "left")
        else:
            clash_end = pairs.withColumn("p_out", F.lit(None).cast("date"))
        clash_end = clash_end.select("seq", F.greatest("o_end0", F.coalesce("p_out", "o_end0"))
                                     .alias("o_end_now"))
        start = F.col("cur_out") if not strict else F.coalesce("cur_out", E.stay_end())
        hits = (cur.select("seq", start.alias("_from")).join(clash_end, "seq")
                .filter(F.col("_from").isNotNull() & (F.col("o_end_now") > F.col("_from")))
                .select("seq").distinct().withColumn("_clash", F.lit(True)))
        cur = cur.join(hits, "seq", "left")
        cur = cur.withColumn("error_code", F.coalesce(
            F.col("static_error"),
            F.when(F.col("new_check_out") <= F.coalesce("cur_out", F.date_add("check_in", 1)),
                   F.lit("CHECK_OUT_BEFORE_ORIGINAL")),
            F.when(_bool(F.col("_clash")), F.lit("ROOM_OVERLAP"))))
        cur = materialize(cur.drop("_won", "_clash"))
        won = materialize(cur.filter(F.col("error_code").isNull())
                          .select("seq", "booking_id", "new_check_out"))
        if prev is not None and _same_rows(prev, won, ["seq"]):
            break
        prev = won
    nights = F.greatest(F.lit(1), F.datediff("new_check_out", "check_in")).cast("int")
    ok = F.col("error_code").isNull()
    outcomes = cur.select("seq", ok.alias("ok"), "error_code",
                          F.when(ok, F.col("new_check_out")).alias("new_check_out"),
                          F.when(ok, nights).alias("total_nights"))
    last = (cur.filter(ok).groupBy("booking_id")
            .agg(F.max_by(F.struct("new_check_out", "check_in"), "seq").alias("m"))
            .select("booking_id", F.col("m.new_check_out").alias("check_out"),
                    F.greatest(F.lit(1), F.datediff("m.new_check_out", "m.check_in"))
                    .cast("int").alias("total_nights")))
    bookings = update_columns(t.bookings, last, "booking_id", ["check_out", "total_nights"])
    return ChangeSet(outcomes, {"bookings": bookings})


# ---------------------------------------------------------------------------
# housekeeping
# ---------------------------------------------------------------------------

CLEAN_STEPS = {"clean_start": "ROOM_CLEAN_START", "clean_finish": "ROOM_CLEAN_FINISH",
               "clean_confirm": "ROOM_CLEAN_CONFIRMED"}


def apply_housekeeping(t: Tables, as_of: str) -> ChangeSet:
    """Move rooms through dirty -> cleaning -> inspected -> available.

    The cycle only moves forward and ``available`` (or any other status) is
    final for these steps, so the state before each request follows from
    three milestones per room: the first start, the first finish after it
    and the first confirm.
    """
    req = (_requests(t, *CLEAN_STEPS).select("seq", "kind", "room_id", "actor_id", "actor_role",
                                             "ip_address"))
    rooms = t.rooms.select("room_id", F.col("status").alias("s0"), F.lit(True).alias("found"))
    r = req.join(rooms, "room_id", "left").withColumn("found", _bool(F.col("found")))
    kind = F.col("kind")
    marks = (r.filter("found").groupBy("room_id")
             .agg(F.min(F.when(kind == "clean_confirm", F.col("seq"))).alias("t_conf"),
                  F.min(F.when(kind == "clean_start", F.col("seq"))).alias("t_start")))
    fin = (r.filter("found").join(marks, "room_id")
           .filter((kind == "clean_finish")
                   & ((F.col("s0") == "cleaning")
                      | ((F.col("s0") == "dirty") & F.col("t_start").isNotNull()
                         & (F.col("seq") > F.col("t_start")))))
           .groupBy("room_id").agg(F.min("seq").alias("t_fin")))
    r = r.join(marks, "room_id", "left").join(fin, "room_id", "left")
    q = F.col("seq")
    s0 = F.col("s0")
    before_fin = F.col("t_fin").isNull() | (q <= F.col("t_fin"))
    before = (F.when(~s0.isin("dirty", "cleaning", "inspected"), s0)
              .when(F.col("t_conf").isNotNull() & (q > F.col("t_conf")), F.lit("available"))
              .when(s0 == "dirty",
                    F.when(F.col("t_start").isNull() | (q <= F.col("t_start")), F.lit("dirty"))
                    .when(before_fin, F.lit("cleaning")).otherwise(F.lit("inspected")))
              .when(s0 == "cleaning", F.when(before_fin, F.lit("cleaning"))
                    .otherwise(F.lit("inspected")))
              .otherwise(F.lit("inspected")))
    r = r.withColumn("before", before)
    need = (F.when(kind == "clean_start", F.col("before") == "dirty")
            .when(kind == "clean_finish", F.col("before") == "cleaning")
            .otherwise(F.col("before").isin("dirty", "cleaning", "inspected")))
    after = (F.when(kind == "clean_start", F.lit("cleaning"))
             .when(kind == "clean_finish", F.lit("inspected")).otherwise(F.lit("available")))
    wrong = (F.when(kind == "clean_start", F.lit("INVALID_STATUS_DIRTY"))
             .when(kind == "clean_finish", F.lit("INVALID_STATUS_CLEANING"))
             .otherwise(F.lit("INVALID_STATUS_CONFIRM")))
    r = (r.withColumn("ok", F.col("found") & _bool(need))
         .withColumn("error_code", F.when(~F.col("found"), F.lit("ROOM_NOT_FOUND"))
                     .when(~F.col("ok"), wrong))
         .withColumn("status_after", F.when(~F.col("found"), _null_str())
                     .when(F.col("ok"), after).otherwise(F.col("before"))))
    v = materialize(r)
    final = (v.filter("found").groupBy("room_id")
             .agg(F.max_by("status_after", "seq").alias("status")))
    rooms_out = _set_room_status(t, final)
    done = v.filter("ok")
    action = (F.when(kind == "clean_start", F.lit(CLEAN_STEPS["clean_start"]))
              .when(kind == "clean_finish", F.lit(CLEAN_STEPS["clean_finish"]))
              .otherwise(F.lit(CLEAN_STEPS["clean_confirm"])))
    audit = audit_rows(t, done, action, "rooms", "room_id", _json(status=F.col("before")),
                       _json(status=F.col("status_after")), as_of)
    outcomes = v.select("seq", "ok", "error_code", "status_after")
    return ChangeSet(outcomes, {"rooms": rooms_out}, audit)


# ---------------------------------------------------------------------------
# service charges
# ---------------------------------------------------------------------------

def add_service_charges(t: Tables, as_of: str) -> ChangeSet:
    """Append charge lines at today's catalogue price; missing or zero quantity is 1."""
    req = _requests(t, "add_charge").select("seq", "booking_id", "service_id", "quantity",
                                            "appointment_time")
    cat = t.services.select("service_id", F.col("price").alias("cat_price"),
                            F.lit(True).alias("_listed"))
    r = req.join(cat, "service_id", "left")
    ok = _bool(F.col("_listed"))
    qty = F.when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit(1)) \
        .otherwise(F.col("quantity")).cast("int")
    v = materialize(r.withColumn("ok", ok).withColumn("qty", qty))
    outcomes = v.select("seq", "ok",
                        F.when(~F.col("ok"), F.lit("SERVICE_NOT_FOUND")).alias("error_code"),
                        F.when(F.col("ok"), F.col("qty")).alias("quantity"),
                        F.when(F.col("ok"), F.col("cat_price")).alias("price"))
    lines = v.filter("ok").select("seq", "booking_id", "service_id",
                                  F.col("qty").alias("quantity"),
                                  F.col("cat_price").alias("price"), "appointment_time",
                                  F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    lines = with_new_ids(lines, t.booking_services, "id", ["seq"])
    out = t.booking_services.unionByName(lines.select(*t.booking_services.columns))
    return ChangeSet(outcomes, {"booking_services": out})


def remove_service_charges(t: Tables, as_of: str) -> ChangeSet:
    """Delete charge lines by id; the first request on an existing line removes it."""
    req = _requests(t, "remove_charge").select("seq", "line_id")
    lines = (keep_keys(t.booking_services, req.select(F.col("line_id").alias("id")), ["id"])
             .select(F.col("id").alias("line_id"), F.lit(True).alias("_has")))
    first = (req.filter(F.col("line_id").isNotNull()).join(lines, "line_id")
             .groupBy("line_id").agg(F.min("seq").alias("_first")))
    v = materialize(req.join(first, "line_id", "left"))
    outcomes = v.select("seq", F.lit(True).alias("ok"),
                        _bool(F.col("seq") == F.col("_first")).alias("removed"))
    gone = first.select(F.col("line_id").alias("id"))
    out = t.booking_services.join(gone, "id", "left_anti")
    return ChangeSet(outcomes, {"booking_services": out})
