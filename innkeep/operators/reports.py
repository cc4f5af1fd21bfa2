"""Dashboard and revenue reporting.

Every figure is one aggregate over whole tables: a partial aggregate per
task, one exchange on the grouping key and a final aggregate.  One-row
figures are combined with one-row cross joins, which broadcast a single row.
The six-month chart series sort ascending and keep the earliest months, as
the dashboard shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.schemas import SUM_MONEY
from innkeep.sources.tables import Tables

CHART_MONTHS = 6
TOP_NATIONALITIES = 5


def _paid(t: Tables) -> DataFrame:
    return t.invoices.filter(F.col("status") == "paid")


def room_status_summary(t: Tables) -> DataFrame:
    """Room counts by headline status and the rounded average nightly price."""
    s = F.col("status")
    return t.rooms.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "available").alias("available"),
        F.count_if(s == "checked_in").alias("occupied"),
        F.count_if(s == "booked").alias("booked"),
        F.count_if(s == "maintenance").alias("maintenance"),
        F.coalesce(F.round(F.avg("price"), 0).cast("bigint"), F.lit(0).cast("bigint"))
        .alias("avg_price"),
    )


ROOM_STATUS_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status = 'available')::BIGINT AS available,
       count(*) FILTER (WHERE status = 'checked_in')::BIGINT AS occupied,
       count(*) FILTER (WHERE status = 'booked')::BIGINT AS booked,
       count(*) FILTER (WHERE status = 'maintenance')::BIGINT AS maintenance,
       coalesce(floor(avg(price) + 0.5), 0)::BIGINT AS avg_price
FROM rooms
"""


def customer_summary(t: Tables) -> DataFrame:
    """Number of customers and distinct guests now checked in."""
    total = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    guests = (t.bookings.filter(F.col("status") == "checked_in")
              .agg(F.countDistinct("customer_id").alias("current_guests")))
    return total.crossJoin(guests)


CUSTOMER_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM customers)::BIGINT AS total_customers,
       (SELECT count(DISTINCT customer_id) FROM bookings WHERE status = 'checked_in')::BIGINT
         AS current_guests
"""


def revenue_by_day(t: Tables) -> DataFrame:
    """Paid revenue per day, counting an invoice on its creation and payment days."""
    days = F.array_distinct(F.array(F.to_date("created_at"), F.to_date("paid_at")))
    days = F.filter(days, lambda d: d.isNotNull())
    return (_paid(t).select(F.explode(days).alias("day"), "total_amount")
            .groupBy("day").agg(E.money_sum("total_amount").alias("revenue")))


REVENUE_BY_DAY_SQL = """
WITH p AS (SELECT invoice_id, total_amount, CAST(created_at AS DATE) AS d1,
                  CAST(paid_at AS DATE) AS d2 FROM invoices WHERE status = 'paid'),
     d AS (SELECT invoice_id, total_amount, d1 AS day FROM p
           UNION SELECT invoice_id, total_amount, d2 FROM p WHERE d2 IS NOT NULL)
SELECT day, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM d GROUP BY day
"""


def revenue_on_day(t: Tables, day: str) -> DataFrame:
    """Paid revenue of one day: invoices created or paid that day, each once."""
    d = F.lit(day).cast("date")
    hit = (F.to_date("created_at") == d) | F.coalesce(F.to_date("paid_at") == d, F.lit(False))
    return _paid(t).filter(hit).agg(E.money_sum0("total_amount").alias("revenue_today"))


REVENUE_ON_DAY_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue_today FROM invoices
WHERE status = 'paid' AND (CAST(created_at AS DATE) = DATE '2025-07-01'
                           OR CAST(paid_at AS DATE) = DATE '2025-07-01')
"""


def revenue_by_month(t: Tables) -> DataFrame:
    """Paid revenue per calendar month of invoice creation."""
    return (_paid(t).groupBy(F.year("created_at").alias("year"),
                             F.month("created_at").alias("month"))
            .agg(E.money_sum("total_amount").alias("revenue")))


REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM invoices WHERE status = 'paid' GROUP BY 1, 2
"""


def revenue_in_month(t: Tables, year: int, month: int) -> DataFrame:
    """Paid revenue of invoices created in one month, as a range filter."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    lo = start.cast("timestamp_ntz")
    hi = F.add_months(start, 1).cast("timestamp_ntz")
    return (_paid(t).filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
            .agg(E.money_sum0("total_amount").alias("revenue_month")))


REVENUE_IN_MONTH_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue_month FROM invoices
WHERE status = 'paid' AND created_at >= TIMESTAMP '2025-07-01'
  AND created_at < TIMESTAMP '2025-08-01'
"""


def _earliest_months(df: DataFrame, n: int, latest: bool = False) -> DataFrame:
    order = F.col("month_start").desc() if latest else F.col("month_start").asc()
    return df.orderBy(order).limit(n)


def revenue_trend(t: Tables, months: int = CHART_MONTHS, latest: bool = False) -> DataFrame:
    """Paid revenue of the first ``months`` creation months, labelled MM/yyyy."""
    agg = (_paid(t).groupBy(F.trunc("created_at", "month").alias("month_start"))
           .agg(E.money_sum("total_amount").alias("value")))
    top = _earliest_months(agg, months, latest)
    return top.orderBy("month_start").select(E.month_label("month_start").alias("label"), "value")


REVENUE_TREND_SQL = """
SELECT strftime(m, '%m/%Y') AS label, value FROM (
  SELECT date_trunc('month', created_at) AS m, CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
  FROM invoices WHERE status = 'paid' GROUP BY 1 ORDER BY 1 LIMIT 6) ORDER BY m
"""


def revenue_structure(t: Tables) -> DataFrame:
    """Split of paid revenue into room, service and surcharge parts.

    The four surcharges are added before summing, so an invoice with any of
    them NULL contributes no surcharge at all.
    """
    surcharge = (F.col("surcharge_checkin_early") + F.col("surcharge_checkout_late")
                 + F.col("surcharge_extra_people") + F.col("surcharge_extra_bed"))
    return _paid(t).agg(E.money_sum0("room_amount").alias("room"),
                        E.money_sum0("service_amount").alias("service"),
                        F.coalesce(F.sum(surcharge), F.lit(0)).cast(SUM_MONEY).alias("surcharge"))


REVENUE_STRUCTURE_SQL = """
SELECT CAST(coalesce(sum(room_amount), 0) AS DECIMAL(38,2)) AS room,
       CAST(coalesce(sum(service_amount), 0) AS DECIMAL(38,2)) AS service,
       CAST(coalesce(sum(surcharge_checkin_early + surcharge_checkout_late
                         + surcharge_extra_people + surcharge_extra_bed), 0) AS DECIMAL(38,2))
         AS surcharge
FROM invoices WHERE status = 'paid'
"""


def _paid_between(t: Tables, start: str, end: str) -> DataFrame:
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return _paid(t).filter((F.col("paid_at") >= lo) & (F.col("paid_at") <= hi))


def revenue_range_summary(t: Tables, start: str, end: str) -> DataFrame:
    """Totals of paid invoices with ``start <= paid_at <= end``."""
    return _paid_between(t, start, end).agg(
        E.money_sum0("total_amount").alias("total_revenue"),
        E.money_sum0("room_amount").alias("room_revenue"),
        E.money_sum0("service_amount").alias("service_revenue"),
        F.count(F.lit(1)).alias("invoice_count"))


REVENUE_RANGE_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(room_amount), 0) AS DECIMAL(38,2)) AS room_revenue,
       CAST(coalesce(sum(service_amount), 0) AS DECIMAL(38,2)) AS service_revenue,
       count(*)::BIGINT AS invoice_count
FROM invoices WHERE status = 'paid'
  AND paid_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
"""


def occupancy_rate(t: Tables) -> DataFrame:
    """Share of rooms now occupied or booked, as a rounded whole percentage."""
    s = F.col("status")
    counts = t.rooms.agg(F.count_if(s == "checked_in").alias("occupied"),
                         F.count_if(s == "booked").alias("booked"),
                         F.count(F.lit(1)).alias("total"))
    rate = F.coalesce(E.pct_half_up(F.col("occupied") + F.col("booked"), F.col("total")),
                      F.lit(0))
    return counts.withColumn("occupancy_rate", rate.cast("int"))


OCCUPANCY_RATE_SQL = """
SELECT occupied, booked, total,
       CAST(CASE WHEN total = 0 THEN 0
            ELSE floor((occupied + booked)::DOUBLE / total::DOUBLE * 100 + 0.5) END AS INTEGER)
         AS occupancy_rate
FROM (SELECT count(*) FILTER (WHERE status = 'checked_in')::BIGINT AS occupied,
             count(*) FILTER (WHERE status = 'booked')::BIGINT AS booked,
             count(*)::BIGINT AS total FROM rooms)
"""


def occupancy_by_month(t: Tables, months: int = CHART_MONTHS, latest: bool = False) -> DataFrame:
    """Distinct rooms used by stays starting in each of the first check-in months."""
    used = (t.bookings.filter(F.col("status").isin("checked_in", "checked_out"))
            .groupBy(F.trunc("check_in", "month").alias("month_start"))
            .agg(F.countDistinct("room_id").alias("occupied_rooms")))
    top = _earliest_months(used, months, latest)
    total = t.rooms.agg(F.count(F.lit(1)).alias("total_rooms"))
    return (top.crossJoin(total).orderBy("month_start")
            .select(E.month_label("month_start").alias("label"), "occupied_rooms", "total_rooms",
                    E.pct_half_up("occupied_rooms", "total_rooms").alias("rate")))


OCCUPANCY_BY_MONTH_SQL = """
WITH m AS (SELECT date_trunc('month', check_in) AS ms, count(DISTINCT room_id)::BIGINT AS occ
           FROM bookings WHERE status IN ('checked_in', 'checked_out')
           GROUP BY 1 ORDER BY 1 LIMIT 6),
     r AS (SELECT count(*)::BIGINT AS n FROM rooms)
SELECT strftime(ms, '%m/%Y') AS label, occ AS occupied_rooms, n AS total_rooms,
       CAST(CASE WHEN n = 0 THEN NULL ELSE floor(occ::DOUBLE / n::DOUBLE * 100 + 0.5) END
            AS INTEGER) AS rate
FROM m, r ORDER BY ms
"""


def room_type_popularity(t: Tables) -> DataFrame:
    """Bookings per room type, cancelled ones included; unbooked types show 0.

    Bookings are first counted per room (a partial aggregate over the big
    table), so only one row per room meets the rooms table.
    """
    per_room = t.bookings_once.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"))
    return (t.rooms.select("room_id", "room_type").join(per_room, "room_id", "left")
            .groupBy("room_type")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("booking_count"))
            .orderBy(F.col("booking_count").desc(), F.col("room_type")))


ROOM_TYPE_POPULARITY_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT r.room_type, count(b.booking_id)::BIGINT AS booking_count
FROM rooms r LEFT JOIN b ON b.room_id = r.room_id
GROUP BY r.room_type ORDER BY booking_count DESC, r.room_type
"""


def booking_trend(t: Tables, months: int = CHART_MONTHS, latest: bool = False) -> DataFrame:
    """Bookings made and cancellations in each of the first creation months."""
    cancelled = F.col("status") == "cancelled"
    agg = (t.bookings_once.groupBy(F.trunc("created_at", "month").alias("month_start"))
           .agg(F.count_if(~cancelled).alias("bookings"),
                F.count_if(cancelled).alias("cancellations")))
    top = _earliest_months(agg, months, latest)
    return top.orderBy("month_start").select(E.month_label("month_start").alias("label"),
                                             "bookings", "cancellations")


BOOKING_TREND_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT strftime(m, '%m/%Y') AS label, bookings, cancellations FROM (
  SELECT date_trunc('month', created_at) AS m,
         count(*) FILTER (WHERE status <> 'cancelled')::BIGINT AS bookings,
         count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancellations
  FROM b GROUP BY 1 ORDER BY 1 LIMIT 6) ORDER BY m
"""


def top_nationalities(t: Tables, n: int = TOP_NATIONALITIES) -> DataFrame:
    """The largest guest nationality groups, read from phone prefixes."""
    return (t.customers.groupBy(E.nationality_from_phone("phone").alias("nationality"))
            .agg(F.count(F.lit(1)).alias("guest_count"))
            .orderBy(F.col("guest_count").desc(), F.col("nationality")).limit(n))


TOP_NATIONALITIES_SQL = """
SELECT nationality, count(*)::BIGINT AS guest_count FROM (
  SELECT CASE WHEN starts_with(phone, '+84') OR starts_with(phone, '0') THEN 'Việt Nam'
              WHEN starts_with(phone, '+1') THEN 'Hoa Kỳ'
              WHEN starts_with(phone, '+81') THEN 'Nhật Bản'
              WHEN starts_with(phone, '+82') THEN 'Hàn Quốc'
              ELSE 'Khác' END AS nationality FROM customers)
GROUP BY 1 ORDER BY guest_count DESC, nationality COLLATE "C" LIMIT 5
"""


def customer_stats(t: Tables) -> DataFrame:
    """Per customer: bookings made, unpaid invoices and total spent.

    A booking counts once per invoice it has (at least once); unpaid
    invoices are NULL for a customer without bookings.  The work is a join
    of bookings with invoices on ``booking_id`` and one aggregate per
    customer; the skewed agency account is handled by the partial aggregate.
    """
    inv = t.invoices.select("booking_id", "status", "total_amount")
    per_customer = (t.bookings_once.select("booking_id", "customer_id")
                    .join(inv, "booking_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("my_bookings"),
                         F.sum(F.when(F.col("status") == "unpaid", 1).otherwise(0))
                         .cast("bigint").alias("unpaid_invoices"),
                         E.money_sum0(F.when(F.col("status") == "paid", F.col("total_amount")))
                         .alias("total_spent")))
    return (t.customers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("my_bookings", F.lit(0)).cast("bigint").alias("my_bookings"),
                    "unpaid_invoices",
                    F.coalesce("total_spent", F.lit(0)).cast(SUM_MONEY).alias("total_spent")))


CUSTOMER_STATS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT c.customer_id, count(b.booking_id)::BIGINT AS my_bookings,
       CAST(sum(CASE WHEN i.status = 'unpaid' THEN 1 ELSE 0 END) AS BIGINT) AS unpaid_invoices,
       CAST(coalesce(sum(CASE WHEN i.status = 'paid' THEN i.total_amount END), 0)
            AS DECIMAL(38,2)) AS total_spent
FROM customers c LEFT JOIN b ON b.customer_id = c.customer_id
LEFT JOIN invoices i ON i.booking_id = b.booking_id
GROUP BY c.customer_id
"""


def shared_figures(t: Tables, as_of: str) -> DataFrame:
    """The eleven hotel figures every dashboard viewer sees, as one row."""
    day = F.lit(as_of).cast("date")
    rooms = room_status_summary(t).select(
        F.col("total").alias("total_rooms"), F.col("available").alias("available_rooms"),
        F.col("occupied").alias("occupied_rooms"), F.col("booked").alias("booked_rooms"),
        F.col("maintenance").alias("maintenance_rooms"), "avg_price")
    paid = _paid(t)
    month_lo = F.trunc(day, "month").cast("timestamp_ntz")
    month_hi = F.add_months(F.trunc(day, "month"), 1).cast("timestamp_ntz")
    today_hit = (F.to_date("created_at") == day) | F.coalesce(F.to_date("paid_at") == day,
                                                               F.lit(False))
    month_hit = (F.col("created_at") >= month_lo) & (F.col("created_at") < month_hi)
    revenue = paid.agg(
        E.money_sum0(F.when(today_hit, F.col("total_amount"))).alias("revenue_today"),
        E.money_sum0(F.when(month_hit, F.col("total_amount"))).alias("revenue_month"))
    rate = occupancy_rate(t).select("occupancy_rate")
    return (rooms.crossJoin(customer_summary(t)).crossJoin(revenue).crossJoin(rate))


SHARED_COLUMNS = ["total_rooms", "available_rooms", "occupied_rooms", "booked_rooms",
                  "maintenance_rooms", "avg_price", "total_customers", "current_guests",
                  "revenue_today", "revenue_month", "occupancy_rate"]


def _series(df: DataFrame, order_cols: list, fields: list) -> DataFrame:
    """Collect a small, bounded series into one ordered array of structs."""
    keyed = df.select(F.struct(*order_cols).alias("k"), F.struct(*fields).alias("v"))
    return keyed.agg(F.transform(F.sort_array(F.collect_list(F.struct("k", "v"))),
                                 lambda x: x["v"]).alias("arr"))


def dashboard(t: Tables, as_of: str) -> DataFrame:
    """The staff dashboard as one row: figures for ``as_of`` plus six series.

    Every series is already reduced to at most a few dozen rows (six months,
    five nationalities, one row per room type) before it is collected into an
    array, so no collect grows with the data.
    """
    shared = shared_figures(t, as_of)

    def arr(df, order_cols, fields, name):
        return _series(df, order_cols, fields).select(F.col("arr").alias(name))

    trend = revenue_trend(t).withColumn("o", F.to_date(F.concat(F.lit("01/"), "label"),
                                                       "dd/MM/yyyy"))
    occ = occupancy_by_month(t).withColumn("o", F.to_date(F.concat(F.lit("01/"), "label"),
                                                          "dd/MM/yyyy"))
    pop = room_type_popularity(t).withColumn("neg", -F.col("booking_count"))
    btr = booking_trend(t).withColumn("o", F.to_date(F.concat(F.lit("01/"), "label"),
                                                     "dd/MM/yyyy"))
    nat = top_nationalities(t).withColumn("neg", -F.col("guest_count"))
    struct_row = revenue_structure(t).select(
        F.struct("room", "service", "surcharge").alias("revenue_structure"))
    out = (shared
           .crossJoin(arr(trend, ["o"], ["label", "value"], "revenue_trend"))
           .crossJoin(arr(occ, ["o"], ["label", "occupied_rooms", "total_rooms", "rate"],
                          "occupancy_by_month"))
           .crossJoin(arr(pop, ["neg", "room_type"], ["room_type", "booking_count"],
                          "room_type_popularity"))
           .crossJoin(arr(btr, ["o"], ["label", "bookings", "cancellations"], "booking_trend"))
           .crossJoin(arr(nat, ["neg", "nationality"], ["nationality", "guest_count"],
                          "top_nationalities"))
           .crossJoin(struct_row))
    return out


def customer_dashboard(t: Tables, as_of: str) -> DataFrame:
    """The guest dashboard for every customer: shared figures plus their own stats."""
    shared = shared_figures(t, as_of)
    stats = customer_stats(t)
    return stats.crossJoin(F.broadcast(shared)).select(
        "customer_id", *SHARED_COLUMNS, "my_bookings", "unpaid_invoices", "total_spent")


def revenue_invoices(t: Tables, start: str, end: str) -> DataFrame:
    """Paid invoices in a closed payment-time range, latest payment first."""
    inv = _paid_between(t, start, end).filter(F.col("paid_at").isNotNull())
    b = t.bookings_once.select("booking_id", "customer_id", "room_id")
    c = t.customers.select("customer_id", F.col("full_name").alias("customer_name"), "phone")
    r = t.rooms.select("room_id", "room_number", "room_type")
    return (inv.join(b, "booking_id").join(c, "customer_id").join(r, "room_id")
            .select("invoice_id", "booking_id", "customer_name", "phone", "room_number",
                    "room_type", "room_amount", "service_amount", "total_amount",
                    "payment_method", "paid_at")
            .orderBy(F.col("paid_at").desc(), F.col("invoice_id")))


REVENUE_INVOICES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT i.invoice_id, i.booking_id, c.full_name AS customer_name, c.phone, r.room_number,
       r.room_type, i.room_amount, i.service_amount, i.total_amount, i.payment_method, i.paid_at
FROM invoices i JOIN b ON b.booking_id = i.booking_id
JOIN customers c ON c.customer_id = b.customer_id JOIN rooms r ON r.room_id = b.room_id
WHERE i.status = 'paid'
  AND i.paid_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
ORDER BY i.paid_at DESC, i.invoice_id
"""


def table_counts(t: Tables) -> DataFrame:
    """Row counts of employees, customers and rooms: the start-up probe."""
    parts = [t.employees.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit("employees").alias("table_name"), "row_count"),
             t.customers.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit("customers").alias("table_name"), "row_count"),
             t.rooms.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit("rooms").alias("table_name"), "row_count")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TABLE_COUNTS_SQL = """
SELECT 'employees' AS table_name, count(*)::BIGINT AS row_count FROM employees
UNION ALL SELECT 'customers', count(*)::BIGINT FROM customers
UNION ALL SELECT 'rooms', count(*)::BIGINT FROM rooms
"""


def room_type_pickup(t: Tables, as_of: str) -> DataFrame:
    """Booking pace: bookings made per week for each coming arrival month and room type.

    ``on_books`` runs over the weeks of one month and type, which are few
    whatever the number of bookings.
    """
    coming = t.bookings.filter(F.col("check_in") >= F.lit(as_of).cast("date")).select(
        "booking_id", "room_id", F.trunc("check_in", "month").alias("arrival_month"),
        F.trunc("created_at", "week").alias("week"), (F.col("status") == "cancelled").alias("gone")).distinct()
    weeks = (coming.join(t.rooms.select("room_id", "room_type"), "room_id")
             .groupBy("arrival_month", "room_type", "week")
             .agg(F.count(F.lit(1)).alias("bookings"), F.count_if("gone").alias("cancelled")))
    so_far = (Window.partitionBy("arrival_month", "room_type").orderBy("week")
              .rowsBetween(Window.unboundedPreceding, 0))
    return weeks.withColumn("on_books", F.sum(F.col("bookings") - F.col("cancelled")).over(so_far))


ROOM_TYPE_PICKUP_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE check_in >= DATE '2025-07-01'),
     w AS (SELECT CAST(date_trunc('month', check_in) AS DATE) AS arrival_month, room_type,
                  CAST(date_trunc('week', b.created_at) AS DATE) AS week, count(*)::BIGINT AS bookings,
                  count(*) FILTER (b.status = 'cancelled')::BIGINT AS cancelled
           FROM b JOIN rooms USING (room_id) GROUP BY 1, 2, 3)
SELECT x.*, (SELECT sum(y.bookings - y.cancelled)::BIGINT FROM w y WHERE y.arrival_month = x.arrival_month
             AND y.room_type = x.room_type AND y.week <= x.week) AS on_books FROM w x
"""
