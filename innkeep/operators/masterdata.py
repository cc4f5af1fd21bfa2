"""Master-data changes (customers, rooms, services, staff) and self-registration.

Changes arrive in ``master_changes`` in ``seq`` order.  A target's life is a
timeline: it exists from its creation (stored, or inserted earlier in the
batch under a new id) until its first delete that passes the checks, and
its values are those of the last accepted update.  Those are per-target
minimums and ``max_by`` picks, so a record with many changes is merged by
an aggregate, not by a sequential fold.  Only staff inserts depend on each
other (usernames must be unused at that moment, and a refused insert takes
no id), which is resolved by repeating the merge until the set of accepted
inserts stops changing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.admission import first_fit
from innkeep.operators.changes import (ChangeSet, audit_rows, materialize, neighbour,
                                       with_new_ids)
from innkeep.sources.tables import Tables


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _changes(t: Tables, entity: str) -> DataFrame:
    return t.master_changes.filter(F.col("entity") == entity)


def merge_timeline(base: DataFrame, ch: DataFrame, id_col: str, fields: list[str],
                   accepted_inserts: DataFrame, insert_values: list[Column]) -> dict:
    """Resolve the timeline of every target of ``ch``.

    ``base``: stored rows (id_col + fields).  ``ch``: seq, op, target_id, the
    field values, and boolean ``upd_static`` / ``del_static`` (the checks of
    updates and deletes that do not depend on existence).
    ``accepted_inserts``: seq of the inserts that are accepted; they get ids
    above the stored ones in seq order.  Returns a dict with ``objects``
    (every row ever alive with ``created``), ``changes`` (with ``exists``,
    ``upd_ok``, ``del_ok``) and ``final`` (the table after all changes).
    """
    ins = (ch.join(accepted_inserts, "seq", "left_semi")
           .select("seq", *[v.alias(f) for v, f in zip(insert_values, fields)]))
    ins = with_new_ids(ins, base, id_col, ["seq"])
    objects = (base.select(id_col, *fields, F.lit(0).cast("bigint").alias("created"))
               .unionByName(ins.select(id_col, *fields, F.col("seq").alias("created"))))
    objects = materialize(objects)
    life = objects.select(F.col(id_col).alias("target_id"), "created")
    dels = (ch.filter((F.col("op") == "delete") & F.col("del_static"))
            .join(life, "target_id").filter(F.col("seq") > F.col("created"))
            .groupBy("target_id").agg(F.min("seq").alias("d_star")))
    c = ch.join(life, "target_id", "left").join(dels, "target_id", "left")
    exists = (F.col("created").isNotNull() & (F.col("seq") > F.col("created"))
              & (F.col("d_star").isNull() | (F.col("seq") <= F.col("d_star"))))
    c = (c.withColumn("exists", F.coalesce(exists, F.lit(False)))
         .withColumn("upd_ok", (F.col("op") == "update") & F.col("exists") & F.col("upd_static"))
         .withColumn("del_ok", (F.col("op") == "delete") & F.col("exists") & F.col("del_static")
                     & (F.col("seq") == F.col("d_star"))))
    c = materialize(c)
    last = (c.filter("upd_ok").groupBy("target_id")
            .agg(F.max_by(F.struct(*fields), "seq").alias("_v")))
    gone = dels.select(F.col("target_id").alias(id_col))
    final = (objects.join(gone, id_col, "left_anti")
             .join(last.withColumnRenamed("target_id", id_col), id_col, "left")
             .select(id_col, *[F.when(F.col("_v").isNotNull(), F.col(f"_v.{f}"))
                               .otherwise(F.col(f)).alias(f) for f in fields], "created"))
    return {"objects": objects, "changes": c, "final": final, "inserts": ins}


def _finish(table: DataFrame, final: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Lay the merged rows out in the stored column order."""
    cols = []
    for name in table.columns:
        cols.append(extra[name].alias(name) if name in extra else F.col(name))
    return final.select(*cols)


# ---------------------------------------------------------------------------
# customers
# ---------------------------------------------------------------------------

CUSTOMER_FIELDS = ["full_name", "email", "phone", "cccd"]


def apply_customer_changes(t: Tables, as_of: str) -> ChangeSet:
    """Customer inserts, full-replacement updates and director-only deletes, in order."""
    created_at = F.lit(as_of).cast("timestamp_ntz")
    ch = _changes(t, "customer").select(
        "seq", "op", "target_id", "actor_id", "actor_role", *CUSTOMER_FIELDS,
        (~(F.coalesce(F.col("actor_role") == E.CUSTOMER_ROLE, F.lit(False))
           & ~F.col("target_id").eqNullSafe(F.col("actor_id")))).alias("upd_static"),
        F.coalesce(F.col("actor_role") == E.DIRECTOR, F.lit(False)).alias("del_static"))
    base = t.customers.select("customer_id", *CUSTOMER_FIELDS, "country", "role", "created_at")
    inserts = ch.filter(F.col("op") == "insert").select("seq")
    m = merge_timeline(base.select("customer_id", *CUSTOMER_FIELDS), ch, "customer_id",
                       CUSTOMER_FIELDS, inserts, [F.col(f) for f in CUSTOMER_FIELDS])
    c = m["changes"]
    op = F.col("op")
    error = (F.when((op == "update") & ~F.col("upd_static"), F.lit("FORBIDDEN"))
             .when((op == "delete") & ~F.col("del_static"), F.lit("FORBIDDEN"))
             .when((op == "delete") & ~F.col("del_ok"), F.lit("CUSTOMER_NOT_FOUND")))
    rows = (F.when(op == "insert", F.lit(1)).when(F.col("upd_ok") | F.col("del_ok"), F.lit(1))
            .otherwise(F.lit(0)).cast("int"))
    outcomes = c.select("seq", error.isNull().alias("ok"), error.alias("error_code"),
                        F.when(error.isNull(), rows).otherwise(F.lit(0)).cast("int")
                        .alias("rows_affected"))
    # Stored rows keep role and created_at; country follows the phone once updated.
    updated_ids = c.filter("upd_ok").select(F.col("target_id").alias("customer_id")).distinct() \
        .withColumn("_upd", F.lit(True))
    final = (m["final"].join(base.select("customer_id", F.col("country").alias("_c0"),
                                         F.col("role").alias("_r0"),
                                         F.col("created_at").alias("_t0")), "customer_id", "left")
             .join(updated_ids, "customer_id", "left"))
    country = F.when(F.col("_upd") | F.col("_c0").isNull(), E.country_from_phone("phone")) \
        .otherwise(F.col("_c0"))
    customers = _finish(t.customers, final, {
        "country": country, "role": F.coalesce("_r0", F.lit(E.CUSTOMER_ROLE)),
        "created_at": F.coalesce("_t0", created_at)})
    return ChangeSet(outcomes, {"customers": customers})


# ---------------------------------------------------------------------------
# rooms
# ---------------------------------------------------------------------------

ROOM_FIELDS = ["room_number", "room_type", "price", "status"]
# Changes of one record are ordered within ranges of this many seq numbers.
SEQ_BUCKET = 4096


def apply_room_changes(t: Tables, as_of: str) -> ChangeSet:
    """Room inserts, updates and deletes, in order; each accepted update is audited."""
    ch = _changes(t, "room").select("seq", "op", "target_id", "actor_id", "actor_role",
                                    "ip_address", *ROOM_FIELDS,
                                    F.lit(True).alias("upd_static"),
                                    F.lit(True).alias("del_static"))
    base = t.rooms.select("room_id", *ROOM_FIELDS)
    inserts = ch.filter(F.col("op") == "insert").select("seq")
    ins_values = [F.col("room_number"), F.col("room_type"), F.col("price"),
                  F.coalesce(F.col("status"), F.lit("available"))]
    m = merge_timeline(base, ch, "room_id", ROOM_FIELDS, inserts, ins_values)
    c = m["changes"]
    op = F.col("op")
    error = F.when((op != "insert") & ~(F.col("upd_ok") | F.col("del_ok")),
                   F.lit("ROOM_NOT_FOUND"))
    after = (F.when(op == "insert", F.coalesce(F.col("status"), F.lit("available")))
             .when(F.col("upd_ok"), F.col("status")).otherwise(_null_str()))
    outcomes = c.select("seq", error.isNull().alias("ok"), error.alias("error_code"),
                        after.alias("status_after"))
    extras = t.rooms.select("room_id", F.col("image").alias("_img"),
                            F.col("services").alias("_svc"))
    final = m["final"].join(extras, "room_id", "left")
    rooms = _finish(t.rooms, final, {"image": F.col("_img"), "services": F.col("_svc")})
    # Old values of an update: the previous accepted update of the room, or its creation.
    born = m["objects"].select(F.col("room_id").alias("target_id"), F.col("created").alias("seq"),
                               *ROOM_FIELDS, F.lit(False).alias("_is_upd"))
    ups = c.filter("upd_ok").select("target_id", "seq", *ROOM_FIELDS,
                                    F.lit(True).alias("_is_upd"), "actor_id", "actor_role",
                                    "ip_address")
    touched = ups.select("target_id").distinct()
    hist = (born.join(touched, "target_id", "left_semi")
            .withColumn("actor_id", F.lit(None).cast("bigint"))
            .withColumn("actor_role", _null_str()).withColumn("ip_address", _null_str())
            .unionByName(ups))
    hist = neighbour(hist, "target_id", ["seq"], F.floor(F.col("seq") / SEQ_BUCKET),
                     ROOM_FIELDS, "lag", "old_")
    done = hist.filter("_is_upd")
    audit = audit_rows(t, done, "UPDATE_ROOM", "rooms", "target_id", _room_json("old_"),
                       _room_json(""), as_of)
    return ChangeSet(outcomes, {"rooms": rooms}, audit)


def _room_json(prefix: str) -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in ROOM_FIELDS]))


# ---------------------------------------------------------------------------
# services
# ---------------------------------------------------------------------------

SERVICE_FIELDS = ["service_name", "price"]


def apply_service_changes(t: Tables, as_of: str) -> ChangeSet:
    """Catalogue inserts, updates and deletes, in order, without validation."""
    ch = _changes(t, "service").select("seq", "op", "target_id", *SERVICE_FIELDS,
                                       F.lit(True).alias("upd_static"),
                                       F.lit(True).alias("del_static"))
    base = t.services.select("service_id", *SERVICE_FIELDS)
    inserts = ch.filter(F.col("op") == "insert").select("seq")
    m = merge_timeline(base, ch, "service_id", SERVICE_FIELDS, inserts,
                       [F.col(f) for f in SERVICE_FIELDS])
    services = m["final"].select("service_id", *SERVICE_FIELDS)
    outcomes = m["changes"].select("seq", F.lit(True).alias("ok"), _null_str().alias("error_code"))
    return ChangeSet(outcomes, {"services": services})


# ---------------------------------------------------------------------------
# employees
# ---------------------------------------------------------------------------

EMPLOYEE_FIELDS = ["full_name", "username", "role", "status"]


def apply_employee_changes(t: Tables, as_of: str) -> ChangeSet:
    """Staff inserts, updates and deletes, in order; new usernames must be unused."""
    created_at = F.lit(as_of).cast("timestamp_ntz")
    status = F.coalesce(F.col("status"), F.lit("active"))
    ch = _changes(t, "employee").select(
        "seq", "op", "target_id", "actor_id", "full_name", "username", "role",
        status.alias("status"), F.lit(True).alias("upd_static"),
        (~F.col("target_id").eqNullSafe(F.col("actor_id"))).alias("del_static"))
    ch = materialize(ch.withColumn(
        "missing", (F.col("op") == "insert") & (E.blank("full_name") | E.blank("username")
                                                | E.blank("role"))))
    base = t.employees.select("employee_id", *EMPLOYEE_FIELDS)
    wanted = ch.filter((F.col("op") == "insert") & ~F.col("missing"))
    accepted = materialize(wanted.select("seq"))
    m = None
    while True:
        m = merge_timeline(base, ch, "employee_id", EMPLOYEE_FIELDS, accepted,
                           [F.col(f) for f in EMPLOYEE_FIELDS])
        # Username segments: each version of a row holds its name until the next one.
        objs = m["objects"].select(F.col("employee_id").alias("target_id"),
                                   F.col("created").alias("from_seq"), "username")
        ups = m["changes"].filter("upd_ok").select("target_id", F.col("seq").alias("from_seq"),
                                                   "username")
        ends = m["changes"].filter("del_ok").select("target_id",
                                                    F.col("seq").alias("d_seq"))
        versions = neighbour(objs.unionByName(ups), "target_id", ["from_seq"],
                             F.floor(F.col("from_seq") / SEQ_BUCKET), ["from_seq"], "lead", "to_")
        segs = (versions.withColumnRenamed("to_from_seq", "to_seq")
                .join(ends, "target_id", "left")
                .select(F.lower("username").alias("ukey"), "from_seq",
                        F.coalesce("to_seq", "d_seq").alias("to_seq"), "d_seq"))
        segs = segs.withColumn("to_seq", F.least("to_seq", F.coalesce("d_seq", "to_seq")))
        taken = (wanted.select("seq", F.lower("username").alias("ukey"))
                 .join(segs, "ukey")
                 .filter((F.col("from_seq") < F.col("seq"))
                         & (F.col("to_seq").isNull() | (F.col("seq") < F.col("to_seq"))))
                 .select("seq").distinct())
        new_accepted = materialize(wanted.select("seq").join(taken, "seq", "left_anti"))
        same = (new_accepted.exceptAll(accepted).limit(1).count() == 0
                and accepted.exceptAll(new_accepted).limit(1).count() == 0)
        accepted = new_accepted
        if same:
            break
    c = m["changes"].join(accepted.withColumn("_acc", F.lit(True)), "seq", "left")
    op = F.col("op")
    error = (F.when((op == "insert") & F.col("missing"), F.lit("MISSING_FIELDS"))
             .when((op == "insert") & ~F.coalesce(F.col("_acc"), F.lit(False)),
                   F.lit("USERNAME_ALREADY_EXISTS"))
             .when((op == "update") & ~F.col("upd_ok"), F.lit("EMPLOYEE_NOT_FOUND"))
             .when((op == "delete") & ~F.col("exists"), F.lit("EMPLOYEE_NOT_FOUND"))
             .when((op == "delete") & ~F.col("del_static"), F.lit("CANNOT_DELETE_SELF")))
    outcomes = c.select("seq", error.isNull().alias("ok"), error.alias("error_code"))
    final = m["final"].join(t.employees.select("employee_id", F.col("created_at").alias("_t0")),
                            "employee_id", "left")
    employees = _finish(t.employees, final, {"created_at": F.coalesce("_t0", created_at)})
    return ChangeSet(outcomes, {"employees": employees})


# ---------------------------------------------------------------------------
# self-registration
# ---------------------------------------------------------------------------

def register_customers(t: Tables, as_of: str) -> ChangeSet:
    """Register signups whose e-mail and phone are unused, in seq order."""
    s = t.signups.select("seq", "full_name", "email", "phone", "cccd",
                         E.email_key("email").alias("ekey"))
    missing = E.blank("full_name") | E.blank("email") | E.blank("phone")
    s = materialize(s.withColumn("missing", missing))
    emails = t.customers.select(E.email_key("email").alias("ekey")).filter(
        F.col("ekey").isNotNull()).distinct()
    phones = t.customers.select("phone").filter(F.col("phone").isNotNull()).distinct()
    live = s.filter(~F.col("missing"))
    stored_hit = (live.join(emails, "ekey", "left_semi").select("seq")
                  .unionByName(live.join(phones, "phone", "left_semi").select("seq")))
    cand = live.select("seq").join(stored_hit, "seq", "left_anti")
    cells = (live.select("seq", F.concat(F.lit("e:"), F.col("ekey")).alias("cell"))
             .unionByName(live.select("seq", F.concat(F.lit("p:"), F.col("phone")).alias("cell"))))
    no_edges = live.select(F.col("seq").alias("a"), F.col("seq").alias("b")).limit(0)
    accepted = materialize(first_fit(cand, cells, no_edges))
    v = s.join(accepted.withColumn("_acc", F.lit(True)), "seq", "left")
    error = (F.when(F.col("missing"), F.lit("MISSING_FIELDS"))
             .when(~F.coalesce(F.col("_acc"), F.lit(False)), F.lit("EMAIL_PHONE_EXISTS")))
    v = materialize(v.withColumn("error_code", error))
    ok = F.col("error_code").isNull()
    outcomes = v.select("seq", ok.alias("ok"), "error_code",
                        F.when(ok, E.country_from_phone("phone")).alias("country"))
    new = v.filter(ok).select("seq", "full_name", "email", "phone", "cccd")
    new = with_new_ids(new, t.customers, "customer_id", ["seq"])
    new = new.select("customer_id", "full_name", "email", "phone",
                     E.country_from_phone("phone").alias("country"), "cccd",
                     F.lit(E.CUSTOMER_ROLE).alias("role"),
                     F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    return ChangeSet(outcomes, {"customers": t.customers.unionByName(new)})
