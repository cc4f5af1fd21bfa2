"""Declared schemas of the stored hotel tables and the request tables.

Money is ``decimal(18,2)``, timestamps are ``timestamp_ntz`` (wall-clock time
without a zone) and ids are 64-bit.  Reading with a declared schema keeps the
types stable across files and lets a job fail early on a drifted file.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROOMS = _s(("room_id", T.LongType()), ("room_number", T.StringType()),
           ("room_type", T.StringType()), ("price", MONEY), ("image", T.StringType()),
           ("services", T.StringType()), ("status", T.StringType()))

CUSTOMERS = _s(("customer_id", T.LongType()), ("full_name", T.StringType()),
               ("email", T.StringType()), ("phone", T.StringType()),
               ("country", T.StringType()), ("cccd", T.StringType()),
               ("role", T.StringType()), ("created_at", TS))

EMPLOYEES = _s(("employee_id", T.LongType()), ("full_name", T.StringType()),
               ("username", T.StringType()), ("role", T.StringType()),
               ("status", T.StringType()), ("created_at", TS))

SERVICES = _s(("service_id", T.LongType()), ("service_name", T.StringType()), ("price", MONEY))

BOOKINGS = _s(("booking_id", T.LongType()), ("customer_id", T.LongType()),
              ("room_id", T.LongType()), ("check_in", T.DateType()),
              ("check_out", T.DateType()), ("total_nights", T.IntegerType()),
              ("status", T.StringType()), ("booking_group_id", T.StringType()),
              ("created_at", TS))

BOOKING_SERVICES = _s(("id", T.LongType()), ("booking_id", T.LongType()),
                      ("service_id", T.LongType()), ("quantity", T.IntegerType()),
                      ("price", MONEY), ("appointment_time", TS), ("created_at", TS))

INVOICES = _s(("invoice_id", T.LongType()), ("booking_id", T.LongType()),
              ("room_amount", MONEY), ("service_amount", MONEY), ("total_amount", MONEY),
              ("status", T.StringType()), ("surcharge_checkin_early", MONEY),
              ("surcharge_checkout_late", MONEY), ("surcharge_extra_people", MONEY),
              ("surcharge_extra_bed", MONEY), ("surcharge_description", T.StringType()),
              ("payment_method", T.StringType()), ("paid_at", TS), ("created_at", TS))

AUDIT_LOGS = _s(("log_id", T.LongType()), ("user_id", T.LongType()),
                ("user_type", T.StringType()), ("action", T.StringType()),
                ("target_table", T.StringType()), ("target_id", T.LongType()),
                ("old_value", T.StringType()), ("new_value", T.StringType()),
                ("ip_address", T.StringType()), ("created_at", TS))

ROOM_SHEET_ROWS = _s(("file", T.StringType()), ("row_no", T.LongType()),
                     ("cells", T.ArrayType(_s(("header", T.StringType()),
                                              ("value", T.StringType())))))

SURCHARGES = _s(("checkin_early", MONEY), ("checkout_late", MONEY),
                ("extra_people", MONEY), ("extra_bed", MONEY), ("description", T.StringType()))

DESK_REQUESTS = _s(("seq", T.LongType()), ("kind", T.StringType()), ("received_at", TS),
                   ("actor_id", T.LongType()), ("actor_role", T.StringType()),
                   ("ip_address", T.StringType()), ("customer_id", T.LongType()),
                   ("room_ids", T.ArrayType(T.LongType())), ("room_id", T.LongType()),
                   ("check_in", T.DateType()), ("check_out", T.DateType()),
                   ("booking_id", T.LongType()), ("full_name", T.StringType()),
                   ("phone", T.StringType()), ("cccd", T.StringType()),
                   ("group_flag", T.BooleanType()), ("surcharges", SURCHARGES),
                   ("new_check_out", T.DateType()), ("invoice_id", T.LongType()),
                   ("payment_method", T.StringType()), ("service_id", T.LongType()),
                   ("quantity", T.IntegerType()), ("appointment_time", TS),
                   ("line_id", T.LongType()), ("login", T.StringType()))

MASTER_CHANGES = _s(("seq", T.LongType()), ("received_at", TS), ("actor_id", T.LongType()),
                    ("actor_role", T.StringType()), ("ip_address", T.StringType()),
                    ("entity", T.StringType()), ("op", T.StringType()),
                    ("target_id", T.LongType()), ("full_name", T.StringType()),
                    ("email", T.StringType()), ("phone", T.StringType()),
                    ("cccd", T.StringType()), ("room_number", T.StringType()),
                    ("room_type", T.StringType()), ("price", MONEY),
                    ("status", T.StringType()), ("service_name", T.StringType()),
                    ("username", T.StringType()), ("role", T.StringType()))

SIGNUPS = _s(("seq", T.LongType()), ("received_at", TS), ("full_name", T.StringType()),
             ("email", T.StringType()), ("phone", T.StringType()), ("cccd", T.StringType()))

STORED = {
    "rooms": ROOMS, "customers": CUSTOMERS, "employees": EMPLOYEES, "services": SERVICES,
    "bookings": BOOKINGS, "booking_services": BOOKING_SERVICES, "invoices": INVOICES,
    "audit_logs": AUDIT_LOGS,
}

INPUTS = {"room_sheet_rows": ROOM_SHEET_ROWS, "desk_requests": DESK_REQUESTS,
          "master_changes": MASTER_CHANGES, "signups": SIGNUPS}

ALL = {**STORED, **INPUTS}

KEYS = {"rooms": "room_id", "customers": "customer_id", "employees": "employee_id",
        "services": "service_id", "bookings": "booking_id", "booking_services": "id",
        "invoices": "invoice_id", "audit_logs": "log_id"}
