"""Desk requests of all kinds, applied as if one at a time in arrival order.

A request sees the state that all earlier ones left: a room booked after its
cancellation, a bill with the charges added before check-out.  Most requests
don't meet, so they are judged together, in rounds.  Each round judges every
request on the stored tables and on what the earlier requests that succeeded in
the round before have done; the rounds end when the successes repeat.  A round
settles at least every request whose predecessors are settled, so that the end
is the one-at-a-time result.

What requests have done is kept as the numbers of the requests that did it: a
stay leaves a state once, a room's night is taken once.  So looking it up is a
join with one row per stay, room or night, however many requests crowd there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.admission import GROUP_PREFIX, inverted_clashes, room_nights
from innkeep.operators.availability import range_join
from innkeep.operators.billing import service_amounts
from innkeep.operators.changes import actor_user_type, keep_keys, materialize, running_max_before, with_new_ids
from innkeep.operators.lifecycle import CLEAN_STEPS, SEQ_BUCKET, SURCHARGE_FIELDS, bill_nights
from innkeep.schemas import MONEY, STORED
from innkeep.sources.tables import Tables

STAYS = ("cancel", "check_in", "check_out", "extend")
KINDS = ("book", *STAYS, "pay", "add_charge", "remove_charge", *CLEAN_STEPS)
#: The state of a room after each cleaning step.
CLEANED = {"clean_start": "cleaning", "clean_finish": "inspected", "clean_confirm": "available"}


@dataclass(frozen=True)
class DeskResult:
    """``outcomes`` (``seq``, ``kind``, ``ok``, ``error_code``), and by table the new and changed rows and the keys of removed ones."""

    outcomes: DataFrame
    changed: dict[str, DataFrame]
    removed: dict[str, DataFrame] = field(default_factory=dict)


def _is(kind: str) -> Column:
    return F.col("kind") == kind


def _before(at: str) -> Column:
    """Whether the request numbered ``at``, if any, came before this one."""
    return F.coalesce(F.col(at) < F.col("seq"), F.lit(False))


class _Desk:
    """What doesn't change from round to round: the requests, and all that they may touch."""

    def __init__(self, t: Tables, as_of: str) -> None:
        self.t, self.as_of, self.today = t, as_of, F.lit(as_of).cast("date")
        self.requests = req = materialize(t.desk_requests.filter(F.col("kind").isin(*KINDS)))
        self._read_bookings(req)
        invoices = materialize(keep_keys(t.invoices, req, ["invoice_id"]).select("invoice_id", "booking_id"))
        named = materialize(keep_keys(t.bookings, req.select("booking_id").unionByName(invoices.select("booking_id")), ["booking_id"]))
        rooms = self.asked.select("room_id").unionByName(named.select("room_id")).unionByName(req.select("room_id"))
        self.stays = materialize(
            named.unionByName(keep_keys(t.bookings, named, ["booking_group_id"]))
            .unionByName(keep_keys(t.bookings, rooms, ["room_id"]).filter(E.is_active())).dropDuplicates(["booking_id"]))
        self.rooms = materialize(keep_keys(t.rooms, rooms.unionByName(self.stays.select("room_id")), ["room_id"]))
        people = keep_keys(t.customers, self.stays, ["customer_id"]).select(
            "customer_id", *[F.col(c).alias(f"c_{c}") for c in ("full_name", "phone", "cccd")], F.lit(True).alias("c_known"))
        self.facts = materialize(self.stays.join(people, "customer_id", "left").join(
            self.rooms.select("room_id", F.col("price").alias("room_price"), F.lit(True).alias("r_known")), "room_id", "left")
            .withColumn("known", F.coalesce(F.col("c_known") & F.col("r_known"), F.lit(False))))
        self._read_stay_requests(req)
        self._read_payments(req, invoices)
        self._find_clashes()

    def _read_bookings(self, req: DataFrame) -> None:
        rooms = F.coalesce("room_ids", F.when(F.col("room_id").isNotNull(), F.array("room_id")), F.array().cast("array<bigint>"))
        customer = F.when(F.col("actor_role") == E.CUSTOMER_ROLE, F.col("actor_id")).otherwise(F.col("customer_id"))
        self.books = req.filter(_is("book")).select(
            "seq", customer.alias("customer_id"), rooms.alias("rooms"), "check_in", "check_out").withColumn("early", E.first_error(
                (F.col("customer_id").isNull() | (F.col("customer_id") == 0), "CUSTOMER_ID_MISSING"),
                (F.size("rooms") == 0, "ROOM_IDS_EMPTY"), (F.col("check_in").isNull(), "CHECK_IN_MISSING")))
        self.asked = materialize(self.books.filter("early is null").select(
            "seq", F.posexplode("rooms").alias("pos", "room_id"), F.col("check_in").alias("w_start"), E.stay_end().alias("w_end"),
            ((F.col("check_in") <= self.today) & (F.col("check_out").isNull() | (F.col("check_out") > self.today))).alias("covers")))

    def _read_stay_requests(self, req: DataFrame) -> None:
        """Requests on stored stays: errors that don't depend on the state, and all stays that each may move."""
        own = req.filter(F.col("kind").isin(*STAYS)).select(
            "seq", "kind", "booking_id", "group_flag", "actor_id", "actor_role", "full_name", "phone", "cccd", "new_check_out").join(
            self.facts, "booking_id", "left")
        stranger = (F.col("actor_role") == E.CUSTOMER_ROLE) & (F.col("actor_id").isNull() | (F.col("customer_id") != F.col("actor_id")))
        has_id = F.coalesce(F.col("c_cccd") != "", F.lit(False))

        def differs(name: str) -> Column:
            return E.norm_text(f"c_{name}") != E.norm_text(name)

        self.own = materialize(own.select(
            "*", has_id.alias("has_id"), E.norm_text("cccd").alias("id_key"),
            E.first_error((_is("extend") & F.col("new_check_out").isNull(), "CHECK_OUT_MISSING"),
                          (~F.coalesce("known", F.lit(False)), "BOOKING_NOT_FOUND"), (_is("cancel") & stranger, "FORBIDDEN")).alias("early"),
            E.first_error((_is("extend") & stranger, "FORBIDDEN"),
                          (_is("extend") & (F.col("new_check_out") <= F.col("check_in")), "CHECK_OUT_BEFORE_CHECK_IN"),
                          (_is("check_in") & (E.blank("full_name") | E.blank("phone") | E.blank("cccd")), "INCOMPLETE_INFO"),
                          (_is("check_in") & differs("full_name"), "NAME_MISMATCH"), (_is("check_in") & differs("phone"), "PHONE_MISMATCH"),
                          (_is("check_in") & has_id & differs("cccd"), "CCCD_MISMATCH")).alias("late")))
        moves = self.own.filter("early is null and kind != 'extend'")
        # A stay without a stored room can't be billed.
        members = self.facts.filter("booking_group_id is not null").select(
            "booking_group_id", F.col("booking_id").alias("member"), F.col("status").alias("member_status"), "r_known")
        whole = moves.filter("group_flag and kind != 'cancel'").select("seq", "kind", "booking_group_id").join(members, "booking_group_id").filter(
            ~_is("check_out") | F.coalesce("r_known", F.lit(False)))
        self.moves = materialize(moves.select("seq", "kind", "booking_id", "status").unionByName(
            whole.select("seq", "kind", F.col("member").alias("booking_id"), F.col("member_status").alias("status"))).distinct())

    def _read_payments(self, req: DataFrame, invoices: DataFrame) -> None:
        """Payments, and all stored invoices that each may pay."""
        stays = self.facts.select("booking_id", "booking_group_id", "known")
        bills = materialize(keep_keys(self.t.invoices, self.facts, ["booking_id"]).join(stays, "booking_id"))
        self.bills = bills
        self.pays = materialize(req.filter(_is("pay")).select("seq", "invoice_id", "group_flag").join(
            bills.filter("known").select("invoice_id", "booking_group_id", F.col("status").alias("bill_status")), "invoice_id", "left"))
        whole = self.pays.filter("group_flag and bill_status is not null").select("seq", "booking_group_id").join(
            bills.select("booking_group_id", "invoice_id"), "booking_group_id").select("seq", "invoice_id")
        self.paid = materialize(self.pays.filter("bill_status is not null").select("seq", "invoice_id").unionByName(whole).distinct())

    def _find_clashes(self) -> None:
        """Stored stays and other requests that a booking or an extension may clash with."""
        longer = self.own.filter("kind = 'extend' and early is null and late is null").filter(F.col("new_check_out") > E.stay_end())
        self.longer = longer.select("seq", "booking_id", "room_id", "check_out", E.stay_end().alias("w_start"), F.col("new_check_out").alias("w_end"))
        asked = self.own.filter(_is("extend")).groupBy("booking_id").agg(F.max("new_check_out").alias("latest"))
        others = self.facts.filter(E.is_active()).join(asked, "booking_id", "left").select(
            F.col("booking_id").alias("other"), "room_id", F.col("check_in").alias("o_start"), E.stay_end().alias("o_end"),
            F.greatest(E.stay_end(), "latest").alias("o_latest"))
        windows = self.asked.select("seq", "pos", "room_id", "w_start", "w_end", F.lit(None).cast("long").alias("self")).unionByName(
            self.longer.select("seq", F.lit(-1).alias("pos"), "room_id", "w_start", "w_end", F.col("booking_id").alias("self")))
        self.stored = materialize(range_join(windows, others, "w_start", "w_end", "o_start", "o_latest", ["room_id"])
                                  .filter(~F.col("self").eqNullSafe(F.col("other"))).select("seq", "pos", "other", "o_end", "w_start"))
        spans = self.asked.select("seq", "room_id", "w_start", "w_end").distinct()
        self.nights = materialize(room_nights(spans))
        self.longer_nights = materialize(room_nights(self.longer.select("seq", "room_id", "w_start", "w_end")))
        self.inverted = materialize(inverted_clashes(spans))
        late = spans.filter("w_end <= w_start").select(F.col("seq").alias("booked"), "room_id", F.col("w_start").alias("b_start"), F.col("w_end").alias("b_end"))
        self.longer_inverted = materialize(range_join(self.longer.select("seq", "room_id", "w_start", "w_end"), late, "w_start", "w_end",
                                                      "b_start", "b_end", ["room_id"]).select("seq", "booked", "b_end"))

    def turns(self, won: DataFrame) -> DataFrame:
        """For each stay, the request that cancelled it, checked it in and checked it out."""
        done = self.moves.join(won, "seq", "left_semi")
        first = done.groupBy("booking_id", "status").agg(F.min(F.when(_is("cancel"), F.col("seq"))).alias("c"), F.min(F.when(_is("check_in"), F.col("seq"))).alias("i"))
        booked = F.col("status") == "booked"
        first = first.select("booking_id", "status", F.when(booked & (F.col("i").isNull() | (F.col("c") < F.col("i"))), F.col("c")).alias("cancelled_at"),
                             F.when(booked & (F.col("c").isNull() | (F.col("i") < F.col("c"))), F.col("i")).alias("in_at"))
        since = F.when(F.col("status") == "checked_in", F.lit(-1)).otherwise(F.col("in_at"))
        outs = (done.filter(_is("check_out")).select("seq", "booking_id").join(first, "booking_id").filter(F.col("seq") > since)
                .groupBy("booking_id").agg(F.min("seq").alias("out_at")))
        return materialize(first.drop("status").join(outs, "booking_id", "left"))

    def room_events(self, won: DataFrame, turns: DataFrame) -> DataFrame:
        """(``seq``, ``room_id``, ``state``) of all that changed a room, but for cleaning."""
        moved = turns.join(self.facts.select("booking_id", "room_id"), "booking_id").select("room_id", F.explode(F.array(
            *[F.struct(F.col(at).alias("seq"), F.lit(state).alias("state"))
              for at, state in (("cancelled_at", "available"), ("in_at", "checked_in"), ("out_at", "dirty"))])).alias("e"))
        booked = self.asked.filter("covers").join(won, "seq", "left_semi").select("seq", "room_id", F.lit("booked").alias("state"))
        return moved.select("e.seq", "room_id", "e.state").filter("seq is not null").unionByName(booked.distinct())

    def cleaning(self, won: DataFrame, events: DataFrame) -> DataFrame:
        """Cleaning requests with the state of their room before each."""
        after = F.element_at(F.create_map(*[F.lit(x) for pair in CLEANED.items() for x in pair]), F.col("kind"))
        steps = self.requests.filter(F.col("kind").isin(*CLEANED)).select("seq", "kind", "room_id", after.alias("after")).join(
            won.withColumn("won", F.lit(True)), "seq", "left")
        rows = steps.select("seq", "kind", "room_id", "after", F.when(F.col("won"), F.col("after")).alias("state")).unionByName(
            events, allowMissingColumns=True)
        rows = running_max_before(rows, "room_id", "seq", F.floor(F.col("seq") / SEQ_BUCKET),
                                  F.when(F.col("state").isNotNull(), F.struct("seq", "state")), "last")
        return rows.filter("kind is not null").join(self.rooms.select("room_id", "status"), "room_id", "left").select(
            "seq", "kind", "room_id", "after", F.coalesce("last.state", "status").alias("before"))

    def _ends(self, won: DataFrame) -> DataFrame:
        return self.own.filter(_is("extend")).join(won, "seq", "left_semi").select(F.col("seq").alias("longer_at"), "booking_id", "new_check_out")

    def judge(self, won: DataFrame) -> DataFrame:
        """``seq`` and ``error_code`` of every request, if those of ``won`` were the ones that succeeded."""
        turns = self.turns(won)
        events = self.room_events(won, turns)
        ends = self._ends(won)

        # Stored stays: gone if cancelled or checked out before, longer if extended before.
        gone = turns.select(F.col("booking_id").alias("other"), F.least("cancelled_at", "out_at").alias("gone_at"))
        later = (self.stored.join(ends.withColumnRenamed("booking_id", "other"), "other").filter(_before("longer_at"))
                 .groupBy("seq", "pos", "other").agg(F.max("new_check_out").alias("later")))
        stored = self.stored.join(gone, "other", "left").filter(~_before("gone_at")).join(later, ["seq", "pos", "other"], "left").select(
            "seq", "pos", "w_start", F.greatest("o_end", "later").alias("end"))
        taken = self.nights.join(won, "seq", "left_semi").groupBy("room_id", "night").agg(F.min("seq").alias("taken_at"))

        # Bookings: the first room of the list that fails decides.
        crowded = self.nights.join(taken, ["room_id", "night"]).filter(_before("taken_at")).select("seq", "room_id").unionByName(
            self.inverted.filter("b < a").join(won.withColumnRenamed("seq", "b"), "b", "left_semi").select(F.col("a").alias("seq"), "room_id"))
        clashes = self.asked.select("seq", "pos", "room_id").join(crowded.distinct(), ["seq", "room_id"]).select("seq", "pos").unionByName(
            stored.filter("pos >= 0 and end > w_start").select("seq", "pos")).distinct().withColumn("clash", F.lit(True))
        freed = events.groupBy("room_id").agg(F.min("seq").alias("freed_at"))
        listed = (self.asked.join(self.rooms.select("room_id", "status"), "room_id", "left").join(freed, "room_id", "left").join(clashes, ["seq", "pos"], "left"))
        room_error = listed.withColumn("code", E.first_error(
            (F.col("status").isNull(), "ROOM_NOT_FOUND"), ((F.col("status") == "maintenance") & ~_before("freed_at"), "ROOM_MAINTENANCE"),
            (F.col("clash"), "ROOM_OVERLAP"))).filter("code is not null").groupBy("seq").agg(F.min_by("code", "pos").alias("code"))
        books = self.books.join(room_error, "seq", "left").select("seq", F.coalesce("early", "code").alias("error_code"))

        # Requests on stored stays.
        now = self.own.join(turns, "booking_id", "left").withColumn("now", F.when(_before("out_at"), F.lit("checked_out")).when(
            _before("cancelled_at"), F.lit("cancelled")).when(_before("in_at"), F.lit("checked_in")).otherwise(F.col("status")))
        fits = F.when(_is("extend"), E.is_active("now")).when(_is("check_out"), F.col("now") == "checked_in").otherwise(F.col("now") == "booked")
        filled = self.first_ids(won).select("customer_id", "filled_at", F.col("id_key").alias("filled_key"))
        longest = running_max_before(
            self.own.filter(_is("extend")).select("seq", "booking_id", "new_check_out").join(won.withColumn("won", F.lit(True)), "seq", "left"),
            "booking_id", "seq", F.floor(F.col("seq") / SEQ_BUCKET), F.when(F.col("won"), F.col("new_check_out")), "longest").select("seq", "longest")
        now = now.join(filled, "customer_id", "left").join(longest, "seq", "left").withColumn("end_now", F.coalesce("longest", "check_out"))
        reach = self.longer.select("seq", "booking_id", "check_out").join(longest, "seq", "left").select("seq", F.coalesce("longest", "check_out").alias("end_now"))
        held = (stored.filter("pos < 0").join(reach, "seq").filter("end > end_now").select("seq")
                .unionByName(self.longer_nights.join(taken, ["room_id", "night"]).filter(_before("taken_at")).join(reach, "seq").filter("night >= end_now").select("seq"))
                .unionByName(self.longer_inverted.join(won.withColumnRenamed("seq", "booked"), "booked", "left_semi").filter(_before("booked"))
                             .join(reach, "seq").filter("b_end > end_now").select("seq")).distinct().withColumn("held", F.lit(True)))
        own = now.join(held, "seq", "left").select("seq", F.coalesce("early", F.when(~fits, F.lit("INVALID_STATUS")), "late", E.first_error(
            (_is("check_in") & ~F.col("has_id") & _before("filled_at") & (F.col("filled_key") != F.col("id_key")), "CCCD_MISMATCH"),
            (_is("extend") & (F.col("new_check_out") <= F.coalesce("end_now", F.date_add("check_in", 1))), "CHECK_OUT_BEFORE_ORIGINAL"),
            (_is("extend") & F.col("held"), "ROOM_OVERLAP"))).alias("error_code"))

        paid_at = self.paid.join(won, "seq", "left_semi").groupBy("invoice_id").agg(F.min("seq").alias("paid_at"))
        pays = self.pays.join(paid_at, "invoice_id", "left").select("seq", E.first_error(
            (F.col("bill_status").isNull(), "INVOICE_NOT_FOUND"), ((F.col("bill_status") == "paid") | _before("paid_at"), "INVOICE_ALREADY_PAID")).alias("error_code"))

        before = F.col("before")
        cleans = self.cleaning(won, events).select("seq", E.first_error(
            (before.isNull(), "ROOM_NOT_FOUND"), (_is("clean_start") & (before != "dirty"), "INVALID_STATUS_DIRTY"),
            (_is("clean_finish") & (before != "cleaning"), "INVALID_STATUS_CLEANING"),
            (_is("clean_confirm") & ~before.isin("dirty", "cleaning", "inspected"), "INVALID_STATUS_CONFIRM")).alias("error_code"))

        catalogue = self.t.services.select("service_id", F.lit(True).alias("listed"))
        charges = self.requests.filter(F.col("kind").isin("add_charge", "remove_charge")).join(catalogue, "service_id", "left").select(
            "seq", E.first_error((_is("add_charge") & F.col("listed").isNull(), "SERVICE_NOT_FOUND")).alias("error_code"))
        return materialize(books.unionByName(own).unionByName(pays).unionByName(cleans).unionByName(charges))

    def first_ids(self, won: DataFrame) -> DataFrame:
        """The citizen id that each customer without one got from their first check-in."""
        return (self.own.filter("kind = 'check_in' and not has_id").join(won, "seq", "left_semi").filter("id_key != ''").groupBy("customer_id")
                .agg(F.min("seq").alias("filled_at"), F.min_by("id_key", "seq").alias("id_key"), F.min_by(E.ws_trim("cccd"), "seq").alias("cccd")))

    # What the requests leave behind.

    def result(self, verdicts: DataFrame) -> DeskResult:
        won = verdicts.filter("error_code is null").select("seq")
        turns = self.turns(won)
        outcomes = self.requests.select("seq", "kind").join(verdicts, "seq").select("seq", "kind", F.col("error_code").isNull().alias("ok"), "error_code")
        created = F.lit(self.as_of).cast("timestamp_ntz")
        done = materialize(self.requests.join(won, "seq", "left_semi"))

        added = with_new_ids(done.filter(_is("add_charge")).join(self.t.services.select("service_id", "price"), "service_id").select(
            "seq", "booking_id", "service_id", F.coalesce(F.nullif("quantity", F.lit(0)), F.lit(1)).cast("int").alias("quantity"), "price",
            "appointment_time", created.alias("created_at")), self.t.booking_services, "id", ["seq"])
        added = materialize(added)
        removed = done.filter("kind = 'remove_charge' and line_id is not null").groupBy(F.col("line_id").alias("id")).agg(F.min("seq").alias("removed_at"))
        removed = materialize(removed.join(keep_keys(self.t.booking_services, removed, ["id"]).select("id"), "id", "left_semi"))

        longest = self._ends(won).groupBy("booking_id").agg(F.max("new_check_out").alias("longest"))
        ended = self.facts.join(turns, "booking_id", "left").join(longest, "booking_id", "left").filter(
            "coalesce(cancelled_at, in_at, out_at) is not null or longest is not null")
        ended = ended.withColumn("total_nights", F.when(F.col("longest").isNotNull(), E.nights_or_one("check_in", "longest")).otherwise(F.col("total_nights")))
        ended = ended.withColumn("check_out", F.coalesce("longest", "check_out"))
        ended = materialize(ended.withColumn("total_nights", F.when(F.col("out_at").isNotNull(), bill_nights(self.as_of)).otherwise(F.col("total_nights"))))
        status = F.when(F.col("out_at").isNotNull(), "checked_out").when(F.col("cancelled_at").isNotNull(), "cancelled").when(
            F.col("in_at").isNotNull(), "checked_in").otherwise(F.col("status"))
        new = materialize(self._new_bookings(won, created))
        names = STORED["bookings"].fieldNames()
        bookings = ended.withColumn("status", status).select(*names).unionByName(new.select(*names))

        events = self.room_events(won, turns)
        cleaned = materialize(self.cleaning(won, events).join(won, "seq", "left_semi"))
        last = events.unionByName(cleaned.select("seq", "room_id", F.col("after").alias("state"))).groupBy("room_id").agg(F.max_by("state", "seq").alias("state"))
        rooms = self.rooms.join(last, "room_id").withColumn("status", F.col("state")).select(*STORED["rooms"].fieldNames())
        blank_id = self.own.filter("kind = 'check_in' and not has_id").join(won, "seq", "left_semi").select("customer_id").distinct()
        filled = blank_id.join(self.first_ids(won).select("customer_id", "cccd"), "customer_id", "left").select("customer_id", F.coalesce("cccd", F.lit("")).alias("filled"))
        customers = keep_keys(self.t.customers, filled, ["customer_id"]).join(filled, "customer_id").withColumn("cccd", F.col("filled")).select(
            *STORED["customers"].fieldNames())
        invoices, paid = self._invoices(won, done, ended.filter("out_at is not null"), added, removed, created)
        changed = {"bookings": bookings, "rooms": rooms, "customers": customers, "invoices": invoices,
                   "booking_services": added, "audit_logs": self._audit(done, ended, paid, cleaned, created)}
        return DeskResult(materialize(outcomes), changed, {"booking_services": removed.select("id")})

    def _new_bookings(self, won: DataFrame, created: Column) -> DataFrame:
        rows = self.books.join(won, "seq", "left_semi").select("seq", "customer_id", "check_in", "check_out", F.size("rooms").alias("n"), F.posexplode("rooms").alias("pos", "room_id"))
        rows = with_new_ids(rows, self.t.bookings, "booking_id", ["seq", "pos"])
        group = F.when(F.col("n") > 1, F.concat(F.lit(GROUP_PREFIX), (F.col("booking_id") - F.col("pos")).cast("string")))
        return rows.select("booking_id", "customer_id", "room_id", "check_in", "check_out", F.when(F.col("check_out").isNotNull(), E.nights_or_one("check_in", "check_out")).alias("total_nights"),
                           F.lit("booked").alias("status"), group.alias("booking_group_id"), created.alias("created_at"))

    def _invoices(self, won: DataFrame, done: DataFrame, out: DataFrame, added: DataFrame, removed: DataFrame, created: Column) -> tuple[DataFrame, DataFrame]:
        """Invoices that were billed or paid, and the payments made."""
        sums = [F.coalesce(F.col("surcharges")[f], F.lit(0)).cast(MONEY).alias(f"surcharge_{f}") for f in SURCHARGE_FIELDS]
        asked = done.filter(_is("check_out")).select(F.col("seq").alias("out_at"), *sums, F.coalesce(F.col("surcharges")["description"], F.lit("")).alias("surcharge_description"))
        # A bill holds the lines that were there when the guest left.
        times = out.select("booking_id", "out_at")
        lines = keep_keys(self.t.booking_services, out, ["booking_id"]).select("id", "booking_id", "service_id", "quantity", F.lit(-1).alias("seq")).unionByName(
            added.select("id", "booking_id", "service_id", "quantity", "seq"))
        lines = lines.join(times, "booking_id").join(removed, "id", "left").filter("seq < out_at and (removed_at is null or removed_at > out_at)")
        billed = out.select("booking_id", "booking_group_id", "out_at", (F.col("total_nights") * F.col("room_price")).cast(MONEY).alias("room_amount")).join(asked, "out_at").join(
            service_amounts(self.t.replace(booking_services=lines)), "booking_id", "left").withColumn("service_amount", F.coalesce("service_amount", F.lit(0)).cast(MONEY))
        total = sum((F.col(f"surcharge_{f}") for f in SURCHARGE_FIELDS), F.col("room_amount") + F.col("service_amount"))
        billed = materialize(billed.withColumn("total_amount", total.cast(MONEY)))
        amounts = ["room_amount", "service_amount", "total_amount", *[f"surcharge_{f}" for f in SURCHARGE_FIELDS], "surcharge_description"]
        new = billed.join(self.bills.select("booking_id"), "booking_id", "left_anti")
        new = with_new_ids(new, self.t.invoices, "invoice_id", ["out_at", "booking_id"]).select(
            "invoice_id", "booking_id", "booking_group_id", *amounts, F.lit("unpaid").alias("status"), F.lit(None).cast("string").alias("payment_method"),
            F.lit(None).cast("timestamp_ntz").alias("paid_at"), created.alias("created_at"), F.col("out_at").alias("since"))
        updates = billed.select("booking_id", F.lit(True).alias("billed"), *[F.col(c).alias(f"new_{c}") for c in amounts])
        old = self.bills.join(updates, "booking_id", "left").select(
            "invoice_id", "booking_id", "booking_group_id", *[F.when(F.col("billed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in amounts],
            "status", "payment_method", "paid_at", "created_at", F.lit(-1).cast("long").alias("since"), "billed")
        both = materialize(old.unionByName(new.withColumn("billed", F.lit(True))))
        # Paying a group also pays the invoices that its check-outs have made by then.
        groups = self.pays.join(won, "seq", "left_semi").filter("group_flag").select("seq", "booking_group_id")
        first = (self.paid.join(won, "seq", "left_semi").unionByName(
            both.filter("since >= 0").select("invoice_id", "booking_group_id", "since").join(groups, "booking_group_id").filter("seq > since").select("seq", "invoice_id"))
            .groupBy("invoice_id").agg(F.min("seq").alias("seq")))
        method = F.when(E.blank("payment_method"), F.lit("cash")).otherwise(F.col("payment_method"))
        paid = materialize(both.filter("status != 'paid'").select("invoice_id").join(first, "invoice_id").join(done.select("seq", method.alias("method")), "seq"))
        now = both.join(paid.select("invoice_id", "method"), "invoice_id", "left").filter("billed or method is not null")
        is_paid = F.col("method").isNotNull()
        return now.withColumn("status", F.when(is_paid, "paid").otherwise(F.col("status"))).withColumn(
            "payment_method", F.coalesce("method", "payment_method")).withColumn("paid_at", F.when(is_paid, created).otherwise(F.col("paid_at"))).select(
            *STORED["invoices"].fieldNames()), paid

    def _audit(self, done: DataFrame, ended: DataFrame, paid: DataFrame, cleaned: DataFrame, created: Column) -> DataFrame:
        def entry(rows: DataFrame, seq: str, action: Column, table: str, target: str, old: dict, new: dict) -> DataFrame:
            old, new = (F.to_json(F.struct(*[v.alias(k) for k, v in x.items()])) for x in (old, new))
            return rows.select(F.col(seq).alias("seq"), action.alias("action"), F.lit(table).alias("target_table"), F.col(target).alias("target_id"),
                               old.alias("old_value"), new.alias("new_value"))

        asked = done.filter(_is("check_out")).select(F.col("seq").alias("out_at"), F.struct(
            *[F.coalesce(F.col("surcharges")[f], F.lit(0)).cast(MONEY).alias(f) for f in SURCHARGE_FIELDS]).alias("extra"))
        step = F.element_at(F.create_map(*[F.lit(x) for pair in CLEAN_STEPS.items() for x in pair]), F.col("kind"))
        rows = [entry(ended.filter("cancelled_at is not null"), "cancelled_at", F.lit("CANCEL_BOOKING"), "bookings", "booking_id",
                      {"status": F.lit("booked")}, {"status": F.lit("cancelled")}),
                entry(ended.filter("out_at is not null").join(asked, "out_at"), "out_at", F.lit("CHECK_OUT_BOOKING"), "bookings", "booking_id",
                      {"status": F.lit("checked_in")}, {"status": F.lit("checked_out"), "surcharges": F.col("extra")}),
                entry(paid, "seq", F.lit("PAY_INVOICE"), "invoices", "invoice_id", {"status": F.lit("unpaid")}, {"status": F.lit("paid"), "payment_method": F.col("method")}),
                entry(cleaned, "seq", step, "rooms", "room_id", {"status": F.col("before")}, {"status": F.col("after")})]
        rows = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
        actors = done.select("seq", F.col("actor_id").alias("user_id"), actor_user_type(F.col("actor_role")).alias("user_type"), "ip_address")
        return with_new_ids(rows.join(actors, "seq").withColumn("created_at", created), self.t.audit_logs, "log_id", ["seq", "target_id"]).select(*STORED["audit_logs"].fieldNames())


def apply_requests(t: Tables, as_of: str) -> DeskResult:
    """Apply the desk requests of ``t`` in ``seq`` order, whatever their kinds.

    Searches and logins change nothing and have no outcome.  A request can't
    name a booking, invoice or line that another one of the same call makes.
    """
    desk = _Desk(t, as_of)
    verdicts, before = desk.judge(desk.requests.select("seq").limit(0)), None
    while True:
        won = verdicts.filter("error_code is null").select("seq")
        now = tuple(won.agg(F.count("seq"), F.bit_xor(F.xxhash64("seq")), F.sum(F.pmod(F.xxhash64("seq"), F.lit(1 << 31)))).first())
        if now == before:
            return desk.result(verdicts)
        verdicts, before = desk.judge(won), now
