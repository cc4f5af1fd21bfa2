"""Audit log reads: the latest entries, per-performer activity and hourly counts.

Performer names come from employees or customers depending on
``user_type``.  The latest-entries report takes a small top-k of each task,
so the log is never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.sources.tables import Tables

AUDIT_TRAIL_SIZE = 200
RECENT_ACTIVITY_SIZE = 50
ANONYMOUS = "Ẩn danh"        # "anonymous": performer of an unknown user type
CUSTOMER_LABEL = "Khách hàng"  # "customer": role shown for non-staff performers


def newest_rows(df: DataFrame, order: list, n: int, key: str) -> DataFrame:
    """The first rows of ``df`` by ``order``, without copies, at least ``n`` if there are so many.

    Each task keeps only its first rows.  Their number grows until enough of
    them differ in ``key``.
    """
    from innkeep.operators.changes import materialize

    m = 2 * n
    while True:
        rows = materialize(df.orderBy(*order).limit(m))
        once = rows.dropDuplicates([key])
        if rows.count() < m or once.count() >= n:
            return once
        m *= 4


def performer_names(rows: DataFrame, t: Tables) -> DataFrame:
    """Add performer_name / performer_role to rows with user_type and user_id.

    Only the ids present in ``rows`` are looked up: the people tables are
    semi-joined to those ids before the left joins.
    """
    emp_ids = rows.filter(F.col("user_type") == "employee").select(
        F.col("user_id").alias("employee_id")).distinct()
    cus_ids = rows.filter(F.col("user_type") == "customer").select(
        F.col("user_id").alias("customer_id")).distinct()
    emp = (t.employees.join(emp_ids, "employee_id", "left_semi")
           .select(F.col("employee_id").alias("_eid"), F.col("full_name").alias("_ename"),
                   F.col("role").alias("_erole")))
    cus = (t.customers.join(cus_ids, "customer_id", "left_semi")
           .select(F.col("customer_id").alias("_cid"), F.col("full_name").alias("_cname")))
    is_emp = F.col("user_type") == "employee"
    is_cus = F.col("user_type") == "customer"
    j = (rows.join(emp, is_emp & (F.col("user_id") == F.col("_eid")), "left")
         .join(cus, is_cus & (F.col("user_id") == F.col("_cid")), "left"))
    name = (F.when(is_emp, F.col("_ename")).when(is_cus, F.col("_cname"))
            .otherwise(F.lit(ANONYMOUS)))
    role = F.when(is_emp, F.col("_erole")).otherwise(F.lit(CUSTOMER_LABEL))
    return (j.withColumn("performer_name", name).withColumn("performer_role", role)
            .drop("_eid", "_ename", "_erole", "_cid", "_cname"))


AUDIT_COLUMNS = ["log_id", "user_id", "user_type", "action", "target_table", "target_id",
                 "old_value", "new_value", "ip_address", "created_at"]


def audit_trail(t: Tables, n: int = AUDIT_TRAIL_SIZE) -> DataFrame:
    """The ``n`` latest audit entries with the performer's name and role."""
    newest = newest_rows(t.audit_logs, [F.col("log_id").desc()], n, "log_id")
    latest = newest.orderBy(F.col("log_id").desc()).limit(n)
    return (performer_names(latest, t).select(*AUDIT_COLUMNS, "performer_name", "performer_role")
            .orderBy(F.col("log_id").desc()))


def staff_activity(t: Tables) -> DataFrame:
    """Audited actions per performer and action, with name and first and last time."""
    agg = (t.audit_once.filter(F.col("user_id").isNotNull())
           .groupBy("user_type", "user_id", "action")
           .agg(F.count(F.lit(1)).alias("entries"), F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at")))
    named = performer_names(agg, t)
    name = F.when(F.col("user_type").isin("employee", "customer"), F.col("performer_name"))
    return named.select("user_type", "user_id", "action", name.alias("performer_name"),
                        "entries", "first_at", "last_at")


STAFF_ACTIVITY_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs WHERE user_id IS NOT NULL),
     g AS (SELECT user_type, user_id, action, count(*)::BIGINT AS entries,
                  min(created_at) AS first_at, max(created_at) AS last_at
           FROM a GROUP BY 1, 2, 3)
SELECT g.user_type, g.user_id, g.action,
       CASE WHEN g.user_type = 'employee' THEN e.full_name
            WHEN g.user_type = 'customer' THEN c.full_name END AS performer_name,
       g.entries, g.first_at, g.last_at
FROM g LEFT JOIN employees e ON g.user_type = 'employee' AND e.employee_id = g.user_id
LEFT JOIN customers c ON g.user_type = 'customer' AND c.customer_id = g.user_id
"""


def hourly_activity(logs: DataFrame) -> DataFrame:
    """Entries and distinct actors per (hour, action) of already deduplicated rows."""
    return (logs.groupBy(E.wall_hour("created_at").alias("hour"), "action")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("user_type", "user_id").alias("actors")))


def audit_activity_by_hour(t: Tables) -> DataFrame:
    """Audit actions per hour of the day they happened and per action."""
    return hourly_activity(t.audit_once)


AUDIT_ACTIVITY_BY_HOUR_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs)
SELECT date_trunc('hour', created_at) AS hour, action, count(*)::BIGINT AS entries,
       count(DISTINCT CASE WHEN user_id IS NOT NULL THEN (user_type, user_id) END)::BIGINT
         AS actors
FROM a GROUP BY 1, 2
"""


def recent_activities(t: Tables, n: int = RECENT_ACTIVITY_SIZE) -> DataFrame:
    """The ``n`` most recently created bookings with guest, room and invoice total.

    Only bookings whose guest and room exist qualify.  Instead of checking
    every booking, the newest ``m`` rows are taken with a per-task top-k (no
    shuffle of the table), their bookings are checked against customers and
    rooms, and ``m`` grows until ``n`` of them qualify or the table is
    exhausted.  Any qualifying booking left out is older than all of those
    taken, so the answer is the same as checking every booking.
    """
    from innkeep.operators.changes import keep_keys, materialize

    order = [F.col("created_at").desc(), F.col("booking_id").desc()]
    m = 4 * n
    while True:
        raw = materialize(t.bookings.orderBy(*order).limit(m))
        exhausted = raw.count() < m
        top = raw.dropDuplicates(["booking_id"])
        cust = keep_keys(t.customers, top, ["customer_id"]).select(
            "customer_id", F.col("full_name").alias("customer_name"), "phone")
        rooms = keep_keys(t.rooms, top, ["room_id"]).select("room_id", "room_number", "room_type")
        cand = top.join(cust, "customer_id").join(rooms, "room_id").orderBy(*order).limit(n)
        if exhausted or cand.count() >= n:
            break
        m *= 4
    inv = (keep_keys(t.invoices, cand, ["booking_id"]).groupBy("booking_id")
           .agg(F.min_by("total_amount", "invoice_id").alias("inv_total")))
    return (cand.join(inv, "booking_id", "left")
            .select("booking_id", "created_at", "status", "check_in", "check_out",
                    "customer_name", "phone", "room_number", "room_type",
                    F.coalesce("inv_total", F.lit(0)).cast("decimal(18,2)").alias("total_amount"))
            .orderBy(*order))


RECENT_ACTIVITIES_SQL = """
WITH b AS (SELECT DISTINCT b.* FROM bookings b
           WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
             AND EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = b.room_id)
           ORDER BY created_at DESC, booking_id DESC LIMIT 50),
     i AS (SELECT booking_id, arg_min(total_amount, invoice_id) AS t FROM invoices GROUP BY 1)
SELECT b.booking_id, b.created_at, b.status, b.check_in, b.check_out,
       c.full_name AS customer_name, c.phone, r.room_number, r.room_type,
       CAST(coalesce(i.t, 0) AS DECIMAL(18,2)) AS total_amount
FROM b JOIN customers c ON c.customer_id = b.customer_id JOIN rooms r ON r.room_id = b.room_id
LEFT JOIN i ON i.booking_id = b.booking_id ORDER BY b.created_at DESC, b.booking_id DESC
"""
