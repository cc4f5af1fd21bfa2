"""Revenue-management and guest-value reports.

* ``room_yield_by_month``: for each calendar month and room type, the
  room-nights on sale (rooms of the type x days), the room-nights sold
  (nights covered by stays that were not cancelled), occupancy, the average
  daily rate and RevPAR.  A paid invoice's room amount is spread evenly over
  the nights of its stay, so revenue lands in the months the guest slept.
* ``guest_lifetime_value``: per customer, stays, nights, paid revenue and
  first and last arrival.
* ``guest_return_cohorts``: guests who come back, by months since their first stay.
* ``housekeeping_turnaround``: per room, how long cleaning cycles took, from
  the audit log's start and confirm steps.

Nights are exploded only for stays (a few nights each, bounded by the stay),
and every aggregate is partial before its exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.changes import neighbour
from innkeep.schemas import SUM_MONEY
from innkeep.sources.tables import Tables


def _sold_nights(t: Tables) -> DataFrame:
    """One row per night of stays that were not cancelled, with room type and its share of what was paid.

    Payments join the stays before these are spread over their nights, so that
    only stays are shuffled and sorted.
    """
    rooms = t.rooms.select("room_id", "room_type")
    paid = (t.invoices.filter(F.col("status") == "paid")
            .groupBy("booking_id").agg(F.sum("room_amount").alias("room_amount")))
    stays = (t.bookings_once.filter(F.col("status") != "cancelled")
             .select("booking_id", "room_id", "check_in", E.stay_end().alias("stay_end"))
             .filter(F.col("stay_end") > F.col("check_in"))
             .join(paid, "booking_id", "left").join(rooms, "room_id"))
    revenue = F.col("room_amount") / F.datediff("stay_end", "check_in")
    return stays.select("room_type", revenue.alias("night_revenue"),
                        F.explode(F.sequence("check_in", F.date_sub("stay_end", 1))).alias("night"))


def room_yield_by_month(t: Tables) -> DataFrame:
    """Occupancy, average daily rate and RevPAR per month and room type."""
    month = F.trunc("night", "month")
    sold = (_sold_nights(t).groupBy(month.alias("month_start"), "room_type")
            .agg(F.count(F.lit(1)).alias("sold_nights"),
                 F.coalesce(F.sum("night_revenue"), F.lit(0)).alias("revenue")))
    rooms = t.rooms.groupBy("room_type").agg(F.count(F.lit(1)).alias("rooms"))
    days = F.datediff(F.add_months("month_start", 1), "month_start")
    out = (sold.join(rooms, "room_type")
           .withColumn("available_nights", (F.col("rooms") * days).cast("bigint")))
    return out.select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"), "room_type",
        "rooms", "available_nights", "sold_nights",
        F.col("revenue").cast(SUM_MONEY).alias("room_revenue"),
        F.round(F.col("sold_nights") / F.col("available_nights"), 4).alias("occupancy"),
        F.round(F.col("revenue") / F.col("sold_nights"), 2).cast("double").alias("adr"),
        F.round(F.col("revenue") / F.col("available_nights"), 2).cast("double").alias("revpar"))


ROOM_YIELD_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT b.booking_id, b.room_id, b.check_in,
                  coalesce(b.check_out, b.check_in + 1) AS e, r.room_type
           FROM bookings b JOIN rooms r ON r.room_id = b.room_id WHERE b.status <> 'cancelled'),
     n AS (SELECT s.booking_id, s.room_type, (s.e - s.check_in) AS nights,
                  CAST(unnest(generate_series(s.check_in, s.e - 1, INTERVAL 1 DAY)) AS DATE)
                    AS night
           FROM s WHERE s.e > s.check_in),
     p AS (SELECT booking_id, sum(room_amount) AS room_amount FROM invoices
           WHERE status = 'paid' GROUP BY 1),
     m AS (SELECT date_trunc('month', n.night) AS ms, n.room_type, count(*) AS sold,
                  coalesce(sum(p.room_amount / n.nights), 0) AS rev
           FROM n LEFT JOIN p ON p.booking_id = n.booking_id GROUP BY 1, 2),
     r AS (SELECT room_type, count(*) AS rooms FROM rooms GROUP BY 1)
SELECT CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month, m.room_type,
       r.rooms::BIGINT AS rooms,
       (r.rooms * date_diff('day', ms, ms + INTERVAL 1 MONTH))::BIGINT AS available_nights,
       sold::BIGINT AS sold_nights, CAST(rev AS DECIMAL(38,2)) AS room_revenue,
       round(sold / (r.rooms * date_diff('day', ms, ms + INTERVAL 1 MONTH)), 4) AS occupancy,
       round(rev / sold, 2)::DOUBLE AS adr,
       round(rev / (r.rooms * date_diff('day', ms, ms + INTERVAL 1 MONTH)), 2)::DOUBLE AS revpar
FROM m JOIN r ON r.room_type = m.room_type
"""


def guest_lifetime_value(t: Tables) -> DataFrame:
    """Per customer: stays, nights, paid revenue and first and last arrival."""
    b = t.bookings_once
    stays = (b.filter(F.col("status") != "cancelled")
             .groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("stays"),
                  F.sum(F.greatest(F.lit(0), F.datediff(E.stay_end(), "check_in")))
                  .cast("bigint").alias("nights"),
                  F.min("check_in").alias("first_arrival"),
                  F.max("check_in").alias("last_arrival")))
    cancels = (b.groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("bookings"),
                    F.count_if(F.col("status") == "cancelled").alias("cancelled")))
    spend = (t.invoices.filter(F.col("status") == "paid").select("booking_id", "total_amount")
             .join(b.select("booking_id", "customer_id"), "booking_id")
             .groupBy("customer_id").agg(E.money_sum("total_amount").alias("paid_revenue")))
    z = F.lit(0)
    return (t.customers.select("customer_id", "full_name")
            .join(cancels, "customer_id", "left").join(stays, "customer_id", "left")
            .join(spend, "customer_id", "left")
            .select("customer_id", "full_name",
                    F.coalesce("bookings", z).cast("bigint").alias("bookings"),
                    F.coalesce("cancelled", z).cast("bigint").alias("cancelled"),
                    F.coalesce("stays", z).cast("bigint").alias("stays"),
                    F.coalesce("nights", z).cast("bigint").alias("nights"),
                    F.coalesce("paid_revenue", z).cast(SUM_MONEY).alias("paid_revenue"),
                    "first_arrival", "last_arrival"))


GUEST_LIFETIME_VALUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
     s AS (SELECT customer_id, count(*) AS stays,
                  sum(greatest(0, coalesce(check_out, check_in + 1) - check_in)) AS nights,
                  min(check_in) AS first_arrival, max(check_in) AS last_arrival
           FROM b WHERE status <> 'cancelled' GROUP BY 1),
     k AS (SELECT customer_id, count(*) AS bookings,
                  count(*) FILTER (WHERE status = 'cancelled') AS cancelled FROM b GROUP BY 1),
     p AS (SELECT b.customer_id, sum(i.total_amount) AS paid FROM invoices i
           JOIN b ON b.booking_id = i.booking_id WHERE i.status = 'paid' GROUP BY 1)
SELECT c.customer_id, c.full_name, coalesce(k.bookings, 0)::BIGINT AS bookings,
       coalesce(k.cancelled, 0)::BIGINT AS cancelled, coalesce(s.stays, 0)::BIGINT AS stays,
       coalesce(s.nights, 0)::BIGINT AS nights,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid_revenue, s.first_arrival,
       s.last_arrival
FROM customers c LEFT JOIN k ON k.customer_id = c.customer_id
LEFT JOIN s ON s.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""


def housekeeping_turnaround(t: Tables) -> DataFrame:
    """Per room: completed cleaning cycles and their minutes, start to confirm.

    A cycle starts at a ROOM_CLEAN_START entry and ends at the next
    ROOM_CLEAN_CONFIRMED entry of the same room (by time, then log id); the
    next entry is found month by month, so a busy room is not sorted in one
    task.
    """
    steps = (t.audit_once.filter((F.col("target_table") == "rooms")
                                 & F.col("action").isin("ROOM_CLEAN_START",
                                                        "ROOM_CLEAN_CONFIRMED"))
             .select(F.col("target_id").alias("room_id"), "action", "created_at", "log_id"))
    nxt = neighbour(steps, "room_id", ["created_at", "log_id"], F.trunc("created_at", "month"),
                    ["action", "created_at"], "lead", "next_")
    nxt = nxt.withColumnRenamed("next_created_at", "next_at")
    cycles = nxt.filter((F.col("action") == "ROOM_CLEAN_START")
                        & (F.col("next_action") == "ROOM_CLEAN_CONFIRMED"))
    minutes = (F.unix_micros(E.wall_instant("next_at"))
               - F.unix_micros(E.wall_instant("created_at"))) / 60_000_000.0
    return (cycles.groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("cycles"),
                 F.round(F.avg(minutes), 2).alias("avg_minutes"),
                 F.round(F.max(minutes), 2).alias("max_minutes")))


HOUSEKEEPING_TURNAROUND_SQL = """
WITH a AS (SELECT DISTINCT target_id AS room_id, action, created_at, log_id FROM audit_logs
           WHERE target_table = 'rooms'
             AND action IN ('ROOM_CLEAN_START', 'ROOM_CLEAN_CONFIRMED')),
     n AS (SELECT *, lead(action) OVER (PARTITION BY room_id ORDER BY created_at, log_id) AS na,
                  lead(created_at) OVER (PARTITION BY room_id ORDER BY created_at, log_id) AS nt
           FROM a)
SELECT room_id, count(*)::BIGINT AS cycles,
       round(avg(epoch(nt) - epoch(created_at)) / 60.0, 2) AS avg_minutes,
       round(max(epoch(nt) - epoch(created_at)) / 60.0, 2) AS max_minutes
FROM n WHERE action = 'ROOM_CLEAN_START' AND na = 'ROOM_CLEAN_CONFIRMED' GROUP BY room_id
"""


def guest_return_cohorts(t: Tables) -> DataFrame:
    """How many guests come back, and what they pay, by months since their first stay.

    Stays are summed up per guest and month before a guest's months meet, so
    that an account with very many stays is a few rows like any other.
    """
    stays = (t.bookings.filter(F.col("status").isin("checked_in", "checked_out"))
             .select("booking_id", "customer_id", F.trunc("check_in", "month").alias("month")).distinct())
    paid = t.invoices.filter("status = 'paid'").groupBy("booking_id").agg(F.sum("total_amount").alias("paid"))
    months = stays.join(paid, "booking_id", "left").groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("paid").alias("paid"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return months.groupBy("cohort", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("guests"), F.sum("stays").alias("stays"), E.money_sum0("paid").alias("revenue"))


GUEST_RETURN_COHORTS_SQL = """
WITH s AS (SELECT DISTINCT booking_id, customer_id, date_trunc('month', check_in)::DATE AS month FROM bookings
           WHERE status IN ('checked_in', 'checked_out')),
     f AS (SELECT customer_id, min(month) AS cohort FROM s GROUP BY 1),
     p AS (SELECT booking_id, sum(total_amount) AS paid FROM invoices WHERE status = 'paid' GROUP BY 1)
SELECT f.cohort, date_diff('month', f.cohort, s.month)::INTEGER AS months_later, count(DISTINCT s.customer_id) AS guests, count(*) AS stays,
       coalesce(sum(p.paid), 0)::DECIMAL(38,2) AS revenue
FROM s JOIN f ON f.customer_id = s.customer_id LEFT JOIN p ON p.booking_id = s.booking_id GROUP BY 1, 2
"""
