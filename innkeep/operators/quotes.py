"""Compare invoices with the room price in force when the stay was booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.changes import running_max_before
from innkeep.schemas import MONEY, SUM_MONEY
from innkeep.sources.tables import Tables


def _price(value: str) -> Column:
    return F.get_json_object(value, "$.price").try_cast(MONEY)


def price_when_booked(t: Tables, stays: DataFrame) -> DataFrame:
    """``booking_id`` and ``quoted_price`` of ``stays``, from the logged price changes of their rooms.

    The last change up to the booking counts; before the first one, the price
    that it replaced; in a room without changes, today's price.  Changes and
    bookings are ordered month by month, so that no room is sorted in one task.
    """
    updates = t.audit_once.filter("action = 'UPDATE_ROOM' and target_table = 'rooms'").select(
        F.col("target_id").alias("room_id"), "created_at", "log_id", _price("new_value").alias("new_price"), _price("old_value").alias("old_price"))
    first = updates.groupBy("room_id").agg(F.min(F.struct("created_at", "log_id", "old_price")).alias("first"))
    # At equal times, the change comes before the booking.
    rows = stays.select("booking_id", "room_id", "created_at", F.lit(1).alias("booked")).unionByName(
        updates.select("room_id", "created_at", "log_id", "new_price", F.lit(0).alias("booked")), allowMissingColumns=True)
    rows = rows.withColumn("order", F.struct("created_at", "booked"))
    month = F.year("created_at") * 12 + F.month("created_at")
    rows = running_max_before(rows, "room_id", "order", month, F.when(F.col("booked") == 0, F.struct("created_at", "log_id", "new_price")), "last")
    today = t.rooms.select("room_id", F.col("price").alias("today"))
    return rows.filter("booked = 1").join(first, "room_id", "left").join(today, "room_id").select(
        "booking_id", F.when(F.col("last").isNotNull(), F.col("last.new_price")).when(F.col("first").isNotNull(), F.col("first.old_price"))
        .otherwise(F.col("today")).alias("quoted_price"))


def quoted_price_differences(t: Tables) -> DataFrame:
    """The room amount of each invoice against the price in force when the stay was booked."""
    stays = t.bookings_once.join(t.invoices.select("booking_id"), "booking_id", "left_semi").select(
        "booking_id", "room_id", "created_at", "total_nights")
    quoted = price_when_booked(t, stays).join(stays.select("booking_id", "total_nights"), "booking_id")
    amount = (F.col("quoted_price") * F.col("total_nights")).cast(SUM_MONEY)
    return t.invoices.select("invoice_id", "booking_id", "room_amount").join(quoted, "booking_id").select(
        "invoice_id", "booking_id", "quoted_price", amount.alias("quoted_amount"), (F.col("room_amount") - amount).cast(SUM_MONEY).alias("difference"))


QUOTED_PRICE_DIFFERENCES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
     u AS (SELECT DISTINCT log_id, target_id, created_at,
                  CASE WHEN json_valid(new_value) THEN try_cast(json_extract_string(new_value, '$.price') AS DECIMAL(18,2)) END AS new_price,
                  CASE WHEN json_valid(old_value) THEN try_cast(json_extract_string(old_value, '$.price') AS DECIMAL(18,2)) END AS old_price
           FROM audit_logs WHERE action = 'UPDATE_ROOM' AND target_table = 'rooms'),
     f AS (SELECT target_id, old_price FROM u QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY created_at, log_id) = 1),
     l AS (SELECT b.booking_id, u.new_price FROM b JOIN u ON u.target_id = b.room_id AND u.created_at <= b.created_at
           QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY u.created_at DESC, u.log_id DESC) = 1),
     q AS (SELECT b.booking_id, b.total_nights, CASE WHEN l.booking_id IS NOT NULL THEN l.new_price WHEN f.target_id IS NOT NULL THEN f.old_price
                                                     ELSE r.price END AS quoted_price
           FROM b JOIN rooms r ON r.room_id = b.room_id LEFT JOIN l ON l.booking_id = b.booking_id LEFT JOIN f ON f.target_id = b.room_id)
SELECT i.invoice_id, i.booking_id, q.quoted_price, (q.quoted_price * q.total_nights)::DECIMAL(38,2) AS quoted_amount,
       (i.room_amount - q.quoted_price * q.total_nights)::DECIMAL(38,2) AS difference
FROM invoices i JOIN q ON q.booking_id = i.booking_id
"""
