"""Controls of the books: what the night auditor and the log reviewer have to look into."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.billing import service_amounts
from innkeep.operators.lifecycle import bill_nights
from innkeep.schemas import SUM_MONEY
from innkeep.sources.tables import Tables

#: Logged actions with the table that each changes and the status that it leaves.
FINAL_STATUS = {"CHECK_OUT_BOOKING": ("bookings", "checked_out"), "CANCEL_BOOKING": ("bookings", "cancelled"),
                "PAY_INVOICE": ("invoices", "paid")}


def audit_gaps(t: Tables) -> DataFrame:
    """Changes that were never logged, and log entries whose change isn't there.

    Entries and stored rows meet in one grouping by their target, which also
    takes care of repeated bookings.
    """
    ours = reduce(lambda a, b: a | b, [(F.col("action") == action) & (F.col("target_table") == table)
                                       for action, (table, _) in FINAL_STATUS.items()])
    entries = t.audit_logs.filter(ours).select("log_id", "action", "target_table", "target_id", "created_at").distinct()
    rows = t.bookings.select(F.lit("bookings").alias("target_table"), F.col("booking_id").alias("target_id"), "status").unionByName(
        t.invoices.select(F.lit("invoices").alias("target_table"), F.col("invoice_id").alias("target_id"), "status"))
    targets = entries.unionByName(rows, allowMissingColumns=True).groupBy("target_table", "target_id").agg(
        F.max("status").alias("status"), *[F.struct(F.count(F.when(F.col("action") == action, 1)).alias("entries"), F.max(
            F.when(F.col("action") == action, F.col("created_at"))).alias("last_logged_at")).alias(action) for action in FINAL_STATUS])

    checks = F.array(*[F.struct(F.lit(action).alias("action"), F.lit(table).alias("table"), F.lit(status).alias("final"), F.col(action).alias("log"))
                       for action, (table, status) in FINAL_STATUS.items()])
    gap = (F.when((F.col("c.log.entries") == 0) & (F.col("status") == F.col("c.final")), "NOT_LOGGED")
           .when((F.col("c.log.entries") > 0) & F.col("status").isNull(), "TARGET_MISSING")
           .when((F.col("c.log.entries") > 0) & (F.col("status") != F.col("c.final")), "NOT_APPLIED"))
    return (targets.withColumn("c", F.explode(checks)).filter(F.col("c.table") == F.col("target_table"))
            .select("c.action", "target_id", gap.alias("gap"), "c.log.entries", "c.log.last_logged_at").filter("gap is not null"))


AUDIT_GAPS_SQL = """
WITH a(action, target_table, final) AS (VALUES ('CHECK_OUT_BOOKING', 'bookings', 'checked_out'), ('CANCEL_BOOKING', 'bookings', 'cancelled'),
                                               ('PAY_INVOICE', 'invoices', 'paid')),
     r AS (SELECT DISTINCT 'bookings' AS target_table, booking_id AS target_id, status FROM bookings
           UNION ALL SELECT 'invoices', invoice_id, status FROM invoices),
     e AS (SELECT l.action, l.target_table, l.target_id, a.final, count(DISTINCT l.log_id) AS entries, max(l.created_at) AS last_logged_at
           FROM audit_logs l JOIN a ON a.action = l.action AND a.target_table = l.target_table GROUP BY ALL)
SELECT e.action, e.target_id, CASE WHEN r.target_id IS NULL THEN 'TARGET_MISSING' ELSE 'NOT_APPLIED' END AS gap, e.entries, e.last_logged_at
FROM e LEFT JOIN r ON r.target_table = e.target_table AND r.target_id = e.target_id
WHERE r.target_id IS NULL OR r.status <> e.final
UNION ALL
SELECT a.action, r.target_id, 'NOT_LOGGED', 0, NULL
FROM r JOIN a ON a.target_table = r.target_table AND a.final = r.status
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.action = a.action AND e.target_id = r.target_id)
"""


def night_audit(t: Tables, as_of: str) -> DataFrame:
    """Stays whose guest never came or never left, or whose billing doesn't fit their status.

    ``amount`` is what checking the stay out on that day would bill, without
    surcharges; it is null if the room is no longer stored.
    """
    day = F.lit(as_of).cast("date")
    invoiced = t.invoices.select("booking_id", F.lit(True).alias("invoiced")).distinct()
    status, billed = F.col("status"), F.col("invoiced").isNotNull()
    issues = F.array_compact(F.array(
        F.when((status == "booked") & (F.col("check_in") < day), "NO_SHOW"),
        F.when((status == "checked_in") & (F.col("check_out") < day), "OVERSTAY"),
        F.when((status == "checked_out") & ~billed, "NOT_BILLED"),
        F.when((status != "checked_out") & billed, "NOT_CHECKED_OUT")))
    stays = (t.bookings.select("booking_id", "customer_id", "room_id", "check_in", "check_out", "total_nights", "status").distinct()
             .join(invoiced, "booking_id", "left").withColumn("issues", issues).filter(F.size("issues") > 0))
    rooms = t.rooms.select("room_id", F.col("price").alias("room_price"))
    amount = bill_nights(as_of) * F.col("room_price") + F.coalesce("service_amount", F.lit(0))
    return (stays.join(rooms, "room_id", "left").join(service_amounts(t), "booking_id", "left")
            .select("booking_id", F.explode("issues").alias("issue"), "customer_id", amount.cast(SUM_MONEY).alias("amount")))


NIGHT_AUDIT_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
     s AS (SELECT l.booking_id, sum(v.price * l.quantity) AS amount FROM booking_services l JOIN services v ON v.service_id = l.service_id
           WHERE l.quantity IS NOT NULL GROUP BY 1),
     i AS (SELECT booking_id, 'NO_SHOW' AS issue FROM b WHERE status = 'booked' AND check_in < DATE '2025-07-01'
           UNION ALL SELECT booking_id, 'OVERSTAY' FROM b WHERE status = 'checked_in' AND check_out < DATE '2025-07-01'
           UNION ALL SELECT booking_id, 'NOT_BILLED' FROM b WHERE status = 'checked_out' AND booking_id NOT IN (SELECT booking_id FROM invoices)
           UNION ALL SELECT booking_id, 'NOT_CHECKED_OUT' FROM b WHERE status <> 'checked_out' AND booking_id IN (SELECT booking_id FROM invoices))
SELECT b.booking_id, i.issue, b.customer_id,
       (r.price * CASE WHEN b.total_nights <> 0 THEN b.total_nights
                       ELSE greatest(1, date_diff('day', b.check_in, coalesce(b.check_out, DATE '2025-07-01'))) END
        + coalesce(s.amount, 0))::DECIMAL(38,2) AS amount
FROM i JOIN b ON b.booking_id = i.booking_id LEFT JOIN rooms r ON r.room_id = b.room_id LEFT JOIN s ON s.booking_id = b.booking_id
"""
