"""Directory reads: lists, keyed lookups, row-level scoping and the role matrix.

Lookups are re-aimed at tables of keys: the keys are deduplicated, joined to
the stored table and flagged ``found``; ties on a key resolve to the
smallest primary key with ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.sources.tables import Tables

# Spreadsheet headers that may carry the room number, in priority order.
ROOM_NUMBER_HEADERS = ("Số phòng", "room_number")


def list_rooms(t: Tables) -> DataFrame:
    """Every room with all its columns, by room number then id."""
    return t.rooms.orderBy("room_number", "room_id")


LIST_ROOMS_SQL = """
SELECT room_id, room_number, room_type, price, image, services, status FROM rooms
ORDER BY room_number COLLATE "C", room_id
"""


def housekeeping_queue(t: Tables) -> DataFrame:
    """Rooms that are dirty, being cleaned or awaiting inspection."""
    return (t.rooms.filter(F.col("status").isin("dirty", "cleaning", "inspected"))
            .select("room_id", "room_number", "room_type", "status")
            .orderBy("room_number", "room_id"))


HOUSEKEEPING_QUEUE_SQL = """
SELECT room_id, room_number, room_type, status FROM rooms
WHERE status IN ('dirty', 'cleaning', 'inspected') ORDER BY room_number COLLATE "C", room_id
"""


def list_customers(t: Tables) -> DataFrame:
    """Customer directory for staff, newest first."""
    return (t.customers.select("customer_id", "full_name", "email", "phone", "country", "cccd",
                               "created_at")
            .orderBy(F.col("customer_id").desc()))


LIST_CUSTOMERS_SQL = """
SELECT customer_id, full_name, email, phone, country, cccd, created_at FROM customers
ORDER BY customer_id DESC
"""


def own_profiles(t: Tables) -> DataFrame:
    """What each requesting guest sees of the directory: their own row, without country.

    Viewers are the customer accounts that sent desk requests; staff see the
    whole directory (``list_customers``) instead.
    """
    viewers = (t.desk_requests
               .filter((F.col("actor_role") == E.CUSTOMER_ROLE) & F.col("actor_id").isNotNull())
               .select(F.col("actor_id").alias("customer_id")).distinct())
    return (t.customers.join(viewers, "customer_id")
            .select("customer_id", "full_name", "email", "phone", "cccd", "created_at"))


OWN_PROFILES_SQL = """
SELECT c.customer_id, c.full_name, c.email, c.phone, c.cccd, c.created_at
FROM customers c
WHERE c.customer_id IN (SELECT actor_id FROM desk_requests
                        WHERE actor_role = 'customer' AND actor_id IS NOT NULL)
"""


def list_employees(t: Tables) -> DataFrame:
    """Staff directory without credentials, newest first."""
    return (t.employees.select("employee_id", "full_name", "username", "role", "status",
                               "created_at")
            .orderBy(F.col("employee_id").desc()))


LIST_EMPLOYEES_SQL = """
SELECT employee_id, full_name, username, role, status, created_at FROM employees
ORDER BY employee_id DESC
"""


def list_services(t: Tables) -> DataFrame:
    """The service catalogue in id order."""
    return t.services.select("service_id", "service_name", "price").orderBy("service_id")


LIST_SERVICES_SQL = "SELECT service_id, service_name, price FROM services ORDER BY service_id"


def sheet_cell(header: str, cells: str = "cells") -> Column:
    """Value of the first non-empty cell of a spreadsheet row under ``header``."""
    hits = F.filter(F.col(cells), lambda c: (c["header"] == F.lit(header))
                    & (F.coalesce(c["value"], F.lit("")) != F.lit("")))
    return F.get(hits, 0)["value"]


def sheet_field(headers, cells: str = "cells") -> Column:
    return F.coalesce(*[sheet_cell(h, cells) for h in headers])


def lookup_rooms_by_number(t: Tables) -> DataFrame:
    """Resolve room numbers named in spreadsheet rows to stored rooms."""
    keys = (t.room_sheet_rows
            .select(F.lower(E.ws_trim(sheet_field(ROOM_NUMBER_HEADERS))).alias("number_key"))
            .filter(F.col("number_key").isNotNull()).distinct())
    rooms = t.rooms.select(F.lower("room_number").alias("number_key"), "room_id", "room_type",
                           "price", "status")
    best = (rooms.join(keys, "number_key", "left_semi").groupBy("number_key")
            .agg(F.min_by(F.struct("room_id", "room_type", "price", "status"),
                          F.col("room_id")).alias("m")))
    return (keys.join(best, "number_key", "left")
            .select("number_key", F.col("m").isNotNull().alias("found"),
                    F.col("m.room_id").alias("room_id"), F.col("m.room_type").alias("room_type"),
                    F.col("m.price").alias("price"), F.col("m.status").alias("status")))


LOOKUP_ROOMS_BY_NUMBER_SQL = r"""
WITH c AS (SELECT s.file, s.row_no, u.cell.header AS h, u.cell.value AS v
           FROM room_sheet_rows s, UNNEST(s.cells) AS u(cell)),
     k AS (SELECT DISTINCT lower(regexp_replace(coalesce(
              (SELECT v FROM c WHERE c.file = s.file AND c.row_no = s.row_no
                 AND h = 'Số phòng' AND v <> '' LIMIT 1),
              (SELECT v FROM c WHERE c.file = s.file AND c.row_no = s.row_no
                 AND h = 'room_number' AND v <> '' LIMIT 1)),
              '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS number_key
           FROM (SELECT DISTINCT file, row_no FROM room_sheet_rows) s),
     m AS (SELECT lower(room_number) AS number_key, room_id, room_type, price, status,
                  row_number() OVER (PARTITION BY lower(room_number) ORDER BY room_id) AS rn
           FROM rooms)
SELECT k.number_key, m.room_id IS NOT NULL AS found, m.room_id, m.room_type, m.price, m.status
FROM k LEFT JOIN m ON m.number_key = k.number_key AND m.rn = 1
WHERE k.number_key IS NOT NULL
"""


def scope_rows(t: Tables) -> DataFrame:
    """Bookings and invoices each requesting customer may see."""
    viewers = (t.desk_requests
               .filter((F.col("actor_role") == E.CUSTOMER_ROLE) & F.col("actor_id").isNotNull())
               .select(F.col("actor_id").alias("customer_id")).distinct())
    own = t.bookings_once.select("booking_id", "customer_id").join(viewers, "customer_id")
    inv = t.invoices.select("booking_id", "invoice_id")
    return (own.join(inv, "booking_id", "left")
            .select(F.col("customer_id").alias("viewer_id"), "booking_id", "invoice_id"))


SCOPE_ROWS_SQL = """
WITH v AS (SELECT DISTINCT actor_id FROM desk_requests
           WHERE actor_role = 'customer' AND actor_id IS NOT NULL),
     b AS (SELECT DISTINCT booking_id, customer_id FROM bookings)
SELECT v.actor_id AS viewer_id, b.booking_id, i.invoice_id
FROM v JOIN b ON b.customer_id = v.actor_id LEFT JOIN invoices i ON i.booking_id = b.booking_id
"""


def _role_ok(level: Column, role: Column) -> Column:
    admin = role == E.DIRECTOR
    staff = role.isin(*E.STAFF_ROLES)
    everyone = staff | (role == E.CUSTOMER_ROLE)
    return F.coalesce(
        F.when(level == "ANY", F.lit(True))
        .when(level == "ADMIN", admin)
        .when(level == "STAFF", staff)
        .when(level == "ALL", everyone)
        .otherwise(F.lit(False)), F.lit(False))


def desk_required_level(kind: Column) -> Column:
    """Role level each desk request kind needs (the routes' role matrix)."""
    return (F.when(kind.isin("book", "cancel", "extend", "pay", "search"), F.lit("ALL"))
            .when(kind.isin("check_in", "check_out", "clean_start", "clean_finish",
                            "clean_confirm", "add_charge", "remove_charge"), F.lit("STAFF"))
            .when(kind == "login", F.lit("ANY"))
            .otherwise(F.lit("NONE")))


def master_required_level(entity: Column, op: Column) -> Column:
    """Role level each master-data change needs; customer inserts have no route."""
    return (F.when(entity == "room", F.lit("ADMIN"))
            .when((entity == "service") & op.isin("insert", "update"), F.lit("STAFF"))
            .when((entity == "service") & (op == "delete"), F.lit("ADMIN"))
            .when(entity == "employee", F.lit("ADMIN"))
            .when((entity == "customer") & (op == "update"), F.lit("ALL"))
            .when((entity == "customer") & (op == "delete"), F.lit("STAFF"))
            .otherwise(F.lit("NONE")))


def authorize_requests(t: Tables) -> DataFrame:
    """Tag each desk and master-data request allowed or FORBIDDEN.

    The role matrix is a fixed CASE expression, so tagging is a projection
    with no join and no shuffle.
    """
    desk = t.desk_requests.select(
        F.lit("desk").alias("source"), "seq",
        _role_ok(desk_required_level(F.col("kind")), F.col("actor_role")).alias("allowed"))
    master = t.master_changes.select(
        F.lit("master").alias("source"), "seq",
        _role_ok(master_required_level(F.col("entity"), F.col("op")),
                 F.col("actor_role")).alias("allowed"))
    both = desk.unionByName(master)
    return both.withColumn("error_code", F.when(~F.col("allowed"), F.lit("FORBIDDEN"))
                           .otherwise(F.lit(None).cast("string")))


AUTHORIZE_REQUESTS_SQL = """
WITH d AS (SELECT 'desk' AS source, seq, CASE
             WHEN kind IN ('book','cancel','extend','pay','search')
               THEN coalesce(actor_role IN ('Giám đốc','Quản lý','Lễ tân','customer'), false)
             WHEN kind IN ('check_in','check_out','clean_start','clean_finish','clean_confirm',
                           'add_charge','remove_charge')
               THEN coalesce(actor_role IN ('Giám đốc','Quản lý','Lễ tân'), false)
             WHEN kind = 'login' THEN true ELSE false END AS allowed FROM desk_requests),
     m AS (SELECT 'master' AS source, seq, CASE
             WHEN entity = 'room' THEN coalesce(actor_role = 'Giám đốc', false)
             WHEN entity = 'service' AND op IN ('insert','update')
               THEN coalesce(actor_role IN ('Giám đốc','Quản lý','Lễ tân'), false)
             WHEN entity = 'service' AND op = 'delete' THEN coalesce(actor_role = 'Giám đốc', false)
             WHEN entity = 'employee' THEN coalesce(actor_role = 'Giám đốc', false)
             WHEN entity = 'customer' AND op = 'update'
               THEN coalesce(actor_role IN ('Giám đốc','Quản lý','Lễ tân','customer'), false)
             WHEN entity = 'customer' AND op = 'delete'
               THEN coalesce(actor_role IN ('Giám đốc','Quản lý','Lễ tân'), false)
             ELSE false END AS allowed FROM master_changes)
SELECT source, seq, allowed, CASE WHEN allowed THEN NULL ELSE 'FORBIDDEN' END AS error_code
FROM (SELECT * FROM d UNION ALL SELECT * FROM m)
"""


def enrich_country(t: Tables) -> DataFrame:
    """Country derived from the phone prefix next to the stored one."""
    derived = E.country_from_phone("phone")
    return t.customers.select(
        "customer_id", "phone", F.col("country").alias("stored_country"),
        derived.alias("derived_country"),
        (~F.col("country").eqNullSafe(derived)).alias("differs"))


ENRICH_COUNTRY_SQL = """
SELECT customer_id, phone, country AS stored_country, d AS derived_country,
       country IS DISTINCT FROM d AS differs
FROM (SELECT *, CASE WHEN starts_with(phone, '+1') THEN 'Hoa Kỳ'
                     WHEN starts_with(phone, '+81') THEN 'Nhật Bản'
                     WHEN starts_with(phone, '+82') THEN 'Hàn Quốc'
                     ELSE 'Việt Nam' END AS d FROM customers)
"""


def lookup(table: DataFrame, keys: DataFrame, key: str, pk: str) -> DataFrame:
    """Resolve a table of keys against ``table``: one row per distinct key with
    ``found`` and the columns of the matching row with the smallest ``pk``
    (NULL when not found).  Only rows whose key is asked for are grouped."""
    wanted = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    cols = [c for c in table.columns if c != key]
    best = (table.join(wanted, key, "left_semi").groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.col(pk)).alias("_m")))
    return (wanted.join(best, key, "left")
            .select(key, F.col("_m").isNotNull().alias("found"),
                    *[F.col(f"_m.{c}").alias(c) for c in cols]))


def invoice_by_booking(t: Tables) -> DataFrame:
    """One invoice per booking: the one with the smallest invoice_id."""
    return (t.invoices.groupBy("booking_id")
            .agg(F.min_by(F.struct("invoice_id", "total_amount", "status", "paid_at"),
                          F.col("invoice_id")).alias("inv")))


def lookup_invoices_by_booking(t: Tables) -> DataFrame:
    """The invoice of each booking named in desk requests, flagging those without one."""
    keys = t.desk_requests.select("booking_id").filter(F.col("booking_id").isNotNull()).distinct()
    inv = (t.invoices.join(keys, "booking_id", "left_semi").groupBy("booking_id")
           .agg(F.min_by(F.struct("invoice_id", "total_amount", "status", "paid_at"),
                         F.col("invoice_id")).alias("inv")))
    return (keys.join(inv, "booking_id", "left")
            .select("booking_id", F.col("inv").isNotNull().alias("found"),
                    F.col("inv.invoice_id").alias("invoice_id"),
                    F.col("inv.total_amount").alias("total_amount"),
                    F.col("inv.status").alias("status"), F.col("inv.paid_at").alias("paid_at")))


LOOKUP_INVOICES_BY_BOOKING_SQL = """
WITH k AS (SELECT DISTINCT booking_id FROM desk_requests WHERE booking_id IS NOT NULL),
     i AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY invoice_id) AS rn
           FROM invoices)
SELECT k.booking_id, i.invoice_id IS NOT NULL AS found, i.invoice_id, i.total_amount, i.status,
       i.paid_at
FROM k LEFT JOIN i ON i.booking_id = k.booking_id AND i.rn = 1
"""


def lookup_customers_by_id(t: Tables) -> DataFrame:
    """The profile behind each customer id named in desk requests, flagging ids not found."""
    people = t.customers.select("customer_id", "full_name", "email", "phone", "cccd", "created_at")
    return lookup(people, t.desk_requests, "customer_id", "customer_id")


LOOKUP_CUSTOMERS_BY_ID_SQL = """
SELECT k.customer_id, c.customer_id IS NOT NULL AS found, full_name, email, phone, cccd, created_at
FROM (SELECT DISTINCT customer_id FROM desk_requests WHERE customer_id IS NOT NULL) k LEFT JOIN customers c USING (customer_id)
"""


def lookup_employees_by_username(t: Tables) -> DataFrame:
    """The staff account that holds each username named in staff changes, flagging free ones."""
    keys = t.master_changes.filter("entity = 'employee' and username <> ''").select(
        F.lower("username").alias("username_key"))
    staff = t.employees.select(F.lower("username").alias("username_key"), "employee_id", "full_name",
                               "username", "role", "status", "created_at")
    return lookup(staff, keys, "username_key", "employee_id")


LOOKUP_EMPLOYEES_BY_USERNAME_SQL = """
SELECT k.username_key, employee_id IS NOT NULL AS found, employee_id, full_name, username, role, status, created_at
FROM (SELECT DISTINCT lower(username) AS username_key FROM master_changes WHERE entity = 'employee' AND username <> '') k
LEFT JOIN (SELECT DISTINCT ON (lower(username)) * FROM employees ORDER BY lower(username), employee_id) e ON lower(e.username) = k.username_key
"""
