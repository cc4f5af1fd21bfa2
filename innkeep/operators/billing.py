"""Bookings, invoices and service charges: the read side of billing.

Joins follow the stored foreign keys.  Inner joins drop orphans where the
listing needs the guest or the room; ``min_by`` picks the smallest invoice
when two share a booking.  Dimension tables (rooms, customers, services) are
joined as they are and Spark's size-checked broadcast threshold decides
whether they travel to the tasks or are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.schemas import SUM_MONEY
from innkeep.sources.tables import Tables

INVOICE_COLUMNS = ["invoice_id", "booking_id", "room_amount", "service_amount", "total_amount",
                   "status", "surcharge_checkin_early", "surcharge_checkout_late",
                   "surcharge_extra_people", "surcharge_extra_bed", "surcharge_description",
                   "payment_method", "paid_at", "created_at"]


def first_invoice_total(t: Tables) -> DataFrame:
    """booking_id and the total of its smallest invoice."""
    return (t.invoices.groupBy("booking_id")
            .agg(F.min_by("total_amount", "invoice_id").alias("invoice_total")))


def booking_list(t: Tables) -> DataFrame:
    """Every booking with guest, room and invoice total, newest first."""
    c = t.customers.select("customer_id", F.col("full_name").alias("customer_name"))
    r = t.rooms.select("room_id", "room_number", F.col("price").alias("room_price"), "room_type")
    return (t.bookings_once.join(c, "customer_id").join(r, "room_id")
            .join(first_invoice_total(t), "booking_id", "left")
            .select("booking_id", "customer_id", "room_id", "check_in", "check_out",
                    "total_nights", "status", "booking_group_id", "created_at", "customer_name",
                    "room_number", "room_price", "room_type",
                    F.coalesce("invoice_total", F.lit(0).cast("decimal(18,2)"))
                    .cast("decimal(18,2)").alias("total_amount"))
            .orderBy(F.col("booking_id").desc()))


BOOKING_LIST_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
     i AS (SELECT booking_id, arg_min(total_amount, invoice_id) AS t FROM invoices GROUP BY 1)
SELECT b.booking_id, b.customer_id, b.room_id, b.check_in, b.check_out, b.total_nights,
       b.status, b.booking_group_id, b.created_at, c.full_name AS customer_name, r.room_number,
       r.price AS room_price, r.room_type, CAST(coalesce(i.t, 0) AS DECIMAL(18,2)) AS total_amount
FROM b JOIN customers c ON c.customer_id = b.customer_id JOIN rooms r ON r.room_id = b.room_id
LEFT JOIN i ON i.booking_id = b.booking_id ORDER BY b.booking_id DESC
"""


def booking_detail(t: Tables) -> DataFrame:
    """Full detail of the bookings named in desk requests, with not-found flags."""
    keys = t.desk_requests.select("booking_id").filter(F.col("booking_id").isNotNull()).distinct()
    b = t.bookings_once.join(keys, "booking_id", "left_semi")
    c = t.customers.select("customer_id", "full_name", "email", "phone", "cccd")
    r = t.rooms.select("room_id", "room_number", "price", "room_type")
    found = b.join(c, "customer_id").join(r, "room_id").withColumn("found", F.lit(True))
    return (keys.join(found, "booking_id", "left")
            .select("booking_id", F.coalesce("found", F.lit(False)).alias("found"),
                    "check_in", "check_out", "total_nights", "status", "booking_group_id",
                    "full_name", "email", "phone", "cccd", "room_number", "price", "room_type"))


BOOKING_DETAIL_SQL = """
WITH k AS (SELECT DISTINCT booking_id FROM desk_requests WHERE booking_id IS NOT NULL),
     f AS (SELECT DISTINCT b.*, c.full_name, c.email, c.phone, c.cccd, r.room_number, r.price,
                  r.room_type
           FROM bookings b JOIN customers c ON c.customer_id = b.customer_id
           JOIN rooms r ON r.room_id = b.room_id)
SELECT k.booking_id, f.booking_id IS NOT NULL AS found, f.check_in, f.check_out, f.total_nights,
       f.status, f.booking_group_id, f.full_name, f.email, f.phone, f.cccd, f.room_number,
       f.price, f.room_type
FROM k LEFT JOIN f ON f.booking_id = k.booking_id
"""


def invoice_list(t: Tables) -> DataFrame:
    """All invoices with guest contact, room and stay, newest first."""
    return _invoice_rows(t).orderBy(F.col("invoice_id").desc())


def _invoice_rows(t: Tables) -> DataFrame:
    b = t.bookings_once.select("booking_id", "customer_id", "room_id", "check_in", "check_out",
                               "total_nights", "booking_group_id")
    c = t.customers.select("customer_id", "full_name", "email", "phone")
    r = t.rooms.select("room_id", "room_number", "room_type")
    return (t.invoices.join(b, "booking_id").join(c, "customer_id").join(r, "room_id")
            .select(*INVOICE_COLUMNS, "full_name", "email", "phone", "room_number", "room_type",
                    "check_in", "check_out", "total_nights", "booking_group_id"))


INVOICE_LIST_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT i.*, c.full_name, c.email, c.phone, r.room_number, r.room_type, b.check_in, b.check_out,
       b.total_nights, b.booking_group_id
FROM invoices i JOIN b ON b.booking_id = i.booking_id
JOIN customers c ON c.customer_id = b.customer_id JOIN rooms r ON r.room_id = b.room_id
ORDER BY i.invoice_id DESC
"""


def group_bookings(t: Tables) -> DataFrame:
    """Members of each booking group with status and current room price."""
    r = t.rooms.select("room_id", F.col("price").alias("room_price"))
    return (t.bookings_once.filter(F.col("booking_group_id").isNotNull()).join(r, "room_id")
            .select("booking_group_id", "booking_id", "room_id", "status", "check_in",
                    "check_out", "total_nights", "room_price"))


GROUP_BOOKINGS_SQL = """
SELECT DISTINCT b.booking_group_id, b.booking_id, b.room_id, b.status, b.check_in, b.check_out,
       b.total_nights, r.price AS room_price
FROM bookings b JOIN rooms r ON r.room_id = b.room_id WHERE b.booking_group_id IS NOT NULL
"""


def group_invoices(t: Tables) -> DataFrame:
    """All invoices of each booking group with room number and type."""
    b = (t.bookings_once.filter(F.col("booking_group_id").isNotNull())
         .select("booking_id", "booking_group_id", "room_id"))
    r = t.rooms.select("room_id", "room_number", "room_type")
    return (t.invoices.select("invoice_id", "booking_id", "total_amount", "status")
            .join(b, "booking_id").join(r, "room_id")
            .select("booking_group_id", "invoice_id", "booking_id", "room_number", "room_type",
                    "total_amount", "status"))


GROUP_INVOICES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT b.booking_group_id, i.invoice_id, i.booking_id, r.room_number, r.room_type,
       i.total_amount, i.status
FROM invoices i JOIN b ON b.booking_id = i.booking_id JOIN rooms r ON r.room_id = b.room_id
WHERE b.booking_group_id IS NOT NULL
"""


def unpaid_group_invoices(t: Tables) -> DataFrame:
    """Per booking group, the invoices not yet paid."""
    b = (t.bookings_once.filter(F.col("booking_group_id").isNotNull())
         .select("booking_id", "booking_group_id"))
    return (t.invoices.filter(F.col("status") != "paid").select("invoice_id", "booking_id")
            .join(b, "booking_id").select("booking_group_id", "invoice_id"))


UNPAID_GROUP_INVOICES_SQL = """
SELECT DISTINCT b.booking_group_id, i.invoice_id
FROM invoices i JOIN bookings b ON b.booking_id = i.booking_id
WHERE i.status <> 'paid' AND b.booking_group_id IS NOT NULL
"""


def service_lines(t: Tables) -> DataFrame:
    """Charge lines priced at today's catalogue price, as billing uses them."""
    s = t.services.select("service_id", "service_name", F.col("price").alias("unit_price"))
    return (t.booking_services.join(s, "service_id")
            .select("id", "booking_id", "service_id", "service_name", "quantity", "unit_price",
                    (F.col("unit_price") * F.col("quantity")).cast(SUM_MONEY).alias("total"),
                    "appointment_time", "created_at"))


SERVICE_LINES_SQL = """
SELECT l.id, l.booking_id, l.service_id, s.service_name, l.quantity, s.price AS unit_price,
       CAST(s.price * l.quantity AS DECIMAL(38,2)) AS total, l.appointment_time, l.created_at
FROM booking_services l JOIN services s ON s.service_id = l.service_id
"""


def invoice_service_lines(t: Tables) -> DataFrame:
    """Service lines as printed on invoices, with the price stored when ordered."""
    s = t.services.select("service_id", "service_name")
    return (t.booking_services.join(s, "service_id")
            .select("id", "booking_id", "service_id", "service_name", "quantity", "price"))


INVOICE_SERVICE_LINES_SQL = """
SELECT l.id, l.booking_id, l.service_id, s.service_name, l.quantity, l.price
FROM booking_services l JOIN services s ON s.service_id = l.service_id
"""


def service_amounts(t: Tables, bookings: DataFrame | None = None) -> DataFrame:
    """booking_id and the sum of current catalogue price x quantity of its lines.

    Lines with a NULL quantity or a service no longer listed add nothing.
    ``bookings`` restricts the lines to those bookings first (a semi join).
    """
    lines = t.booking_services.select("booking_id", "service_id", "quantity")
    if bookings is not None:
        from innkeep.operators.changes import keep_keys
        lines = keep_keys(lines, bookings, ["booking_id"])
    s = t.services.select("service_id", "price")
    return (lines.filter(F.col("quantity").isNotNull()).join(s, "service_id")
            .groupBy("booking_id")
            .agg(F.sum(F.col("price") * F.col("quantity")).cast(SUM_MONEY).alias("service_amount")))


def booking_service_totals(t: Tables) -> DataFrame:
    """Per booking, the service amount check-out would bill at today's prices."""
    ids = t.bookings.select("booking_id").distinct()
    return (ids.join(service_amounts(t), "booking_id", "left")
            .select("booking_id", F.coalesce("service_amount", F.lit(0)).cast(SUM_MONEY)
                    .alias("service_amount")))


BOOKING_SERVICE_TOTALS_SQL = """
WITH a AS (SELECT l.booking_id, sum(s.price * l.quantity) AS amt
           FROM booking_services l JOIN services s ON s.service_id = l.service_id
           WHERE l.quantity IS NOT NULL GROUP BY 1)
SELECT b.booking_id, CAST(coalesce(a.amt, 0) AS DECIMAL(38,2)) AS service_amount
FROM (SELECT DISTINCT booking_id FROM bookings) b LEFT JOIN a ON a.booking_id = b.booking_id
"""


INVOICE_NOTICE_SUBJECT = "Hóa đơn thanh toán #"   # "Payment invoice #"
INVOICE_NOTICE_GREETING = "Xin chào "             # "Hello "


def invoice_notices(t: Tables) -> DataFrame:
    """The invoice e-mail outbox: recipient, subject and greeting, or why none."""
    req = (t.desk_requests.filter((F.col("kind") == "pay") & F.col("invoice_id").isNotNull())
           .select("seq", "invoice_id"))
    inv = t.invoices.select("invoice_id", "booking_id")
    b = t.bookings_once.select("booking_id", "customer_id")
    c = t.customers.select("customer_id", "full_name", "email", F.lit(True).alias("has_customer"))
    found = inv.join(b, "booking_id").join(c, "customer_id")
    j = req.join(found, "invoice_id", "left")
    err = E.first_error((F.col("has_customer").isNull(), "INVOICE_NOT_FOUND"),
                        (E.blank("email"), "EMAIL_MISSING"))
    return (j.withColumn("error_code", err)
            .select("seq", "invoice_id", "error_code",
                    F.when(F.col("error_code").isNull(), F.col("email")).alias("recipient"),
                    F.when(F.col("error_code").isNull(),
                           F.concat(F.lit(INVOICE_NOTICE_SUBJECT),
                                    F.col("invoice_id").cast("string"))).alias("subject"),
                    F.when(F.col("error_code").isNull(),
                           F.concat(F.lit(INVOICE_NOTICE_GREETING), F.col("full_name"),
                                    F.lit(","))).alias("greeting")))


INVOICE_NOTICES_SQL = """
WITH r AS (SELECT seq, invoice_id FROM desk_requests WHERE kind = 'pay' AND invoice_id IS NOT NULL),
     f AS (SELECT DISTINCT i.invoice_id, c.full_name, c.email FROM invoices i
           JOIN bookings b ON b.booking_id = i.booking_id
           JOIN customers c ON c.customer_id = b.customer_id),
     e AS (SELECT r.seq, r.invoice_id, f.full_name, f.email,
                  CASE WHEN f.invoice_id IS NULL THEN 'INVOICE_NOT_FOUND'
                       WHEN f.email IS NULL OR f.email = '' THEN 'EMAIL_MISSING' END AS error_code
           FROM r LEFT JOIN f ON f.invoice_id = r.invoice_id)
SELECT seq, invoice_id, error_code,
       CASE WHEN error_code IS NULL THEN email END AS recipient,
       CASE WHEN error_code IS NULL THEN 'Hóa đơn thanh toán #' || invoice_id::VARCHAR END
         AS subject,
       CASE WHEN error_code IS NULL THEN 'Xin chào ' || full_name || ',' END AS greeting
FROM e
"""


def outstanding_balances(t: Tables) -> DataFrame:
    """Per customer, invoices not yet paid and the amount owed."""
    b = t.bookings_once.select("booking_id", "customer_id")
    return (t.invoices.filter(F.col("status") != "paid").join(b, "booking_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("unpaid_invoices"),
                 E.money_sum("total_amount").alias("amount_due"),
                 F.min("created_at").alias("oldest_created_at")))


OUTSTANDING_BALANCES_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id FROM bookings)
SELECT b.customer_id, count(*)::BIGINT AS unpaid_invoices,
       CAST(sum(i.total_amount) AS DECIMAL(38,2)) AS amount_due,
       min(i.created_at) AS oldest_created_at
FROM invoices i JOIN b ON b.booking_id = i.booking_id WHERE i.status <> 'paid'
GROUP BY b.customer_id
"""


def group_billing_summary(t: Tables) -> DataFrame:
    """Per booking group: rooms, invoices, billed and paid amounts, open invoices."""
    b = (t.bookings_once.filter(F.col("booking_group_id").isNotNull())
         .select("booking_id", "booking_group_id", "status"))
    members = b.groupBy("booking_group_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"))
    inv = (t.invoices.select("booking_id", F.col("status").alias("inv_status"), "total_amount")
           .join(b.select("booking_id", "booking_group_id"), "booking_id")
           .groupBy("booking_group_id")
           .agg(F.count(F.lit(1)).alias("invoices"),
                E.money_sum("total_amount").alias("billed"),
                E.money_sum(F.when(F.col("inv_status") == "paid", F.col("total_amount")))
                .alias("paid"),
                F.count_if(F.col("inv_status") != "paid").alias("open_invoices")))
    zero = F.lit(0)
    return (members.join(inv, "booking_group_id", "left")
            .select("booking_group_id", "bookings", "cancelled",
                    F.coalesce("invoices", zero).cast("bigint").alias("invoices"),
                    F.coalesce("billed", zero).cast(SUM_MONEY).alias("billed"),
                    F.coalesce("paid", zero).cast(SUM_MONEY).alias("paid"),
                    F.coalesce("open_invoices", zero).cast("bigint").alias("open_invoices")))


GROUP_BILLING_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, booking_group_id, status FROM bookings
           WHERE booking_group_id IS NOT NULL),
     m AS (SELECT booking_group_id, count(*)::BIGINT AS bookings,
                  count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled
           FROM b GROUP BY 1),
     i AS (SELECT b.booking_group_id, count(*)::BIGINT AS invoices,
                  sum(i.total_amount) AS billed,
                  sum(CASE WHEN i.status = 'paid' THEN i.total_amount END) AS paid,
                  count(*) FILTER (WHERE i.status <> 'paid')::BIGINT AS open_invoices
           FROM invoices i JOIN b ON b.booking_id = i.booking_id GROUP BY 1)
SELECT m.booking_group_id, m.bookings, m.cancelled, coalesce(i.invoices, 0)::BIGINT AS invoices,
       CAST(coalesce(i.billed, 0) AS DECIMAL(38,2)) AS billed,
       CAST(coalesce(i.paid, 0) AS DECIMAL(38,2)) AS paid,
       coalesce(i.open_invoices, 0)::BIGINT AS open_invoices
FROM m LEFT JOIN i ON i.booking_group_id = m.booking_group_id
"""


def invoice_reconciliation(t: Tables) -> DataFrame:
    """Check each invoice against its parts and against its stored service lines."""
    lines = (t.booking_services.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
             .groupBy("booking_id")
             .agg(F.sum(F.col("price") * F.col("quantity")).alias("line_amount")))
    z = F.lit(0)
    parts = (F.col("room_amount") + F.col("service_amount")
             + F.coalesce("surcharge_checkin_early", z) + F.coalesce("surcharge_checkout_late", z)
             + F.coalesce("surcharge_extra_people", z) + F.coalesce("surcharge_extra_bed", z))
    return (t.invoices.join(lines, "booking_id", "left")
            .select("invoice_id", parts.cast(SUM_MONEY).alias("parts_total"), "total_amount",
                    "service_amount",
                    F.coalesce("line_amount", z).cast(SUM_MONEY).alias("line_amount"))
            .select("invoice_id", "parts_total",
                    (F.col("parts_total") == F.col("total_amount")).alias("total_matches"),
                    "line_amount",
                    (F.col("line_amount") == F.col("service_amount")).alias("service_matches")))


INVOICE_RECONCILIATION_SQL = """
WITH l AS (SELECT booking_id, sum(price * quantity) AS amt FROM booking_services
           WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY 1),
     p AS (SELECT i.invoice_id, i.total_amount, i.service_amount,
                  CAST(i.room_amount + i.service_amount + coalesce(i.surcharge_checkin_early, 0)
                       + coalesce(i.surcharge_checkout_late, 0)
                       + coalesce(i.surcharge_extra_people, 0)
                       + coalesce(i.surcharge_extra_bed, 0) AS DECIMAL(38,2)) AS parts_total,
                  CAST(coalesce(l.amt, 0) AS DECIMAL(38,2)) AS line_amount
           FROM invoices i LEFT JOIN l ON l.booking_id = i.booking_id)
SELECT invoice_id, parts_total, parts_total = total_amount AS total_matches, line_amount,
       line_amount = service_amount AS service_matches
FROM p
"""


def service_revenue_by_month(t: Tables) -> DataFrame:
    """Service sales per month and service, at the prices stored on the lines."""
    amount = F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(),
                    F.col("price") * F.col("quantity"))
    agg = (t.booking_services
           .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                    "service_id")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").cast("bigint").alias("quantity"),
                F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_MONEY).alias("amount")))
    s = t.services.select("service_id", "service_name")
    return agg.join(s, "service_id", "left").select("year", "month", "service_id", "service_name",
                                                   "lines", "quantity", "amount")


SERVICE_REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(l.created_at) AS INTEGER) AS year, CAST(month(l.created_at) AS INTEGER) AS month,
       l.service_id, any_value(s.service_name) AS service_name, count(*)::BIGINT AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(l.price * l.quantity), 0) AS DECIMAL(38,2)) AS amount
FROM booking_services l LEFT JOIN services s ON s.service_id = l.service_id
GROUP BY 1, 2, 3
"""


def room_type_revenue_by_month(t: Tables) -> DataFrame:
    """Paid revenue per payment month and current room type."""
    b = t.bookings_once.select("booking_id", "room_id")
    r = t.rooms.select("room_id", "room_type")
    return (t.invoices.filter((F.col("status") == "paid") & F.col("paid_at").isNotNull())
            .join(b, "booking_id").join(r, "room_id")
            .groupBy(F.year("paid_at").alias("year"), F.month("paid_at").alias("month"),
                     "room_type")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 E.money_sum("room_amount").alias("room_revenue"),
                 E.money_sum("service_amount").alias("service_revenue"),
                 E.money_sum("total_amount").alias("total_revenue")))


ROOM_TYPE_REVENUE_BY_MONTH_SQL = """
WITH b AS (SELECT DISTINCT booking_id, room_id FROM bookings)
SELECT CAST(year(i.paid_at) AS INTEGER) AS year, CAST(month(i.paid_at) AS INTEGER) AS month,
       r.room_type, count(*)::BIGINT AS invoices,
       CAST(sum(i.room_amount) AS DECIMAL(38,2)) AS room_revenue,
       CAST(sum(i.service_amount) AS DECIMAL(38,2)) AS service_revenue,
       CAST(sum(i.total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM invoices i JOIN b ON b.booking_id = i.booking_id JOIN rooms r ON r.room_id = b.room_id
WHERE i.status = 'paid' AND i.paid_at IS NOT NULL GROUP BY 1, 2, 3
"""


def _lines_by_booking(t: Tables) -> DataFrame:
    """booking_id and its printed service lines (stored price), ordered by line id."""
    s = t.services.select("service_id", "service_name")
    line = F.struct("id", "service_id", "service_name", "quantity", "price")
    return (t.booking_services.join(s, "service_id")
            .groupBy("booking_id")
            .agg(F.transform(F.sort_array(F.collect_list(line)),
                             lambda x: F.struct(x["service_id"].alias("service_id"),
                                                x["service_name"].alias("service_name"),
                                                x["quantity"].alias("quantity"),
                                                x["price"].alias("price"))).alias("services")))


def invoice_documents(t: Tables) -> DataFrame:
    """Each invoice as a document: the listing columns, its service lines and,
    for a grouped stay, every invoice of the group with its own lines.

    Lines are collected once per booking and group documents once per group,
    then joined back, so a group of g rooms costs g rows per group plus g
    references, not g squared rows built in one place.  A booking without
    lines gets an empty list; an ungrouped booking gets no group list.
    Ungrouped bookings, which are most of them, share the missing group as a
    key, so their own id spreads them over the tasks.
    """
    lines = _lines_by_booking(t)
    empty = F.array().cast("array<struct<service_id:bigint,service_name:string,"
                           "quantity:int,price:decimal(18,2)>>")
    member = (group_invoices(t).join(lines, "booking_id", "left")
              .withColumn("services", F.coalesce("services", empty)))
    doc = F.struct("invoice_id", "booking_id", "room_number", "room_type", "total_amount",
                   "status", "services")
    groups = (member.groupBy("booking_group_id")
              .agg(F.sort_array(F.collect_list(doc)).alias("group_invoices"),
                   F.min(F.lit(0).cast("bigint")).alias("_apart")))
    apart = F.when(F.col("booking_group_id").isNull(), F.col("booking_id")).otherwise(0)
    base = _invoice_rows(t).withColumnRenamed("phone", "customer_phone")
    cols = [c for c in base.columns]
    return (base.join(lines, "booking_id", "left")
            .withColumn("services", F.coalesce("services", empty))
            .withColumn("_apart", apart)
            .join(groups, ["booking_group_id", "_apart"], "left")
            .select(*cols, "services", "group_invoices"))
