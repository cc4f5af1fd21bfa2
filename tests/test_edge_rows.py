"""Rare rows: skipped files, null cells, lost rooms, copies in logs and files with other columns.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import same_result
from conftest_shared import duck
from innkeep import schemas
from innkeep.functions.graph import connected_components
from innkeep.operators import activity, directory, ingest, lifecycle, reports
from innkeep.sources import snapshot
from innkeep.sources.tables import Tables

DAY = dt.datetime(2025, 6, 1, 12)


def table(spark, name: str, rows: list[dict]):
    """A stored table of ``rows``; columns that a row leaves out are null."""
    schema = schemas.ALL[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(500)] + [(900, 901)], "a long, b long")
    found = {x.node: x.root for x in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(501)}, 900: 900, 901: 900}
    assert connected_components(links.limit(0)).count() == 0


def test_audit_trail_counts_copies_once(spark):
    logs = [{"log_id": k, "user_id": k % 3, "user_type": ("employee", "customer", "robot")[k % 3], "action": "PAY_INVOICE",
             "target_table": "invoices", "target_id": k, "created_at": DAY} for k in range(12)]
    t = Tables(spark, frames={
        "audit_logs": table(spark, "audit_logs", logs + [logs[11]] * 20),
        "employees": table(spark, "employees", [{"employee_id": 0, "full_name": "An", "role": "Quản lý"}]),
        "customers": table(spark, "customers", [{"customer_id": 7, "full_name": "Binh"}])})
    rows = [(x.log_id, x.performer_name, x.performer_role) for x in activity.audit_trail(t, 3).collect()]
    assert rows == [(11, "Ẩn danh", "Khách hàng"), (10, None, "Khách hàng"), (9, "An", "Quản lý")]


def test_skipped_files_and_null_cells_of_room_sheets(spark):
    def cells(**values):
        names = {"no": "STT", "room": "Số phòng", "kind": "Loại phòng"}
        return [{"header": names[k], "value": v} for k, v in values.items()]

    rows = [{"file": "a", "row_no": 2, "cells": cells(no="sep=,")},
            {"file": "b", "row_no": 2, "cells": cells(no=None, room="X1", kind="Deluxe")}]
    t = Tables(spark, frames={"room_sheet_rows": table(spark, "room_sheet_rows", rows), "rooms": table(spark, "rooms", [])})
    assert [x.room_number for x in ingest.normalize_room_rows(t.room_sheet_rows).collect()] == ["X1"]
    counts = sorted(tuple(x) for x in ingest.room_import(t, "2025-07-01").outcomes.collect())
    assert counts == [("a", 0, 0, 0), ("b", 1, 0, 0)]


def test_group_member_without_a_stored_room_checks_in(spark):
    stays = [{"booking_id": k, "customer_id": 1, "room_id": room, "check_in": DAY.date(), "status": "booked", "booking_group_id": "G",
              "created_at": DAY} for k, room in ((1, 5), (2, 99))]
    guest = {"full_name": "An", "phone": "1", "cccd": "2"}
    t = Tables(spark, frames={
        "bookings": table(spark, "bookings", stays), "customers": table(spark, "customers", [{"customer_id": 1, **guest}]),
        "rooms": table(spark, "rooms", [{"room_id": 5, "room_number": "5", "price": Decimal(1), "status": "booked"}]),
        "desk_requests": table(spark, "desk_requests", [{"seq": 1, "kind": "check_in", "booking_id": 1, "group_flag": True, **guest}])})
    done = lifecycle.check_in_guests(t, "2025-07-01")
    assert done.outcomes.first().bookings_checked_in == 2
    assert {x.status for x in done.tables["bookings"].collect()} == {"checked_in"}


def test_only_snapshots_without_repeats_count_as_such(spark, tmp_path):
    for name, flag in (("changed", False), ("clean", True)):
        snapshot.write_manifest(spark, f"{tmp_path}/{name}", [("bookings", 2, 2, 0)], flag)
    found = [Tables(spark, f"{tmp_path}/{name}").deduplicated for name in ("changed", "clean", "missing")]
    assert found == [False, True, False]


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    rows = table(spark, "services", [{"service_id": 1, "service_name": "Spa", "price": Decimal(1)}])
    rows.write.parquet(f"{tmp_path}/services.parquet")
    snapshot.check_schema(spark, f"{tmp_path}/services.parquet", schemas.ALL["services"])
    rows.drop("price").write.mode("append").parquet(f"{tmp_path}/services.parquet")
    with pytest.raises(snapshot.SchemaMismatch, match="missing column price"):
        snapshot.check_schema(spark, f"{tmp_path}/services.parquet", schemas.ALL["services"])


def test_room_type_pickup(spark, sf_small):
    ok, columns = same_result(reports.room_type_pickup(Tables(spark, sf_small), "2025-07-01"), duck(sf_small),
                              reports.ROOM_TYPE_PICKUP_SQL)
    assert ok, columns


def test_lookups_flag_missing_keys(spark, sf_small):
    con, t = duck(sf_small), Tables(spark, sf_small)
    for frame, sql in ((directory.lookup_customers_by_id(t), directory.LOOKUP_CUSTOMERS_BY_ID_SQL), 
                       (directory.lookup_employees_by_username(t), directory.LOOKUP_EMPLOYEES_BY_USERNAME_SQL)):
        ok, columns = same_result(frame, con, sql)
        assert ok, columns


def test_customer_without_a_name_is_found(spark):
    t = Tables(spark, frames={"customers": table(spark, "customers", [{"customer_id": 1, "phone": "09"}]),
                              "desk_requests": table(spark, "desk_requests", [{"seq": k, "customer_id": k} for k in (1, 2)])})
    assert sorted((x.customer_id, x.found, x.phone) for x in directory.lookup_customers_by_id(t).collect()) == [(1, True, "09"), (2, False, None)]


def test_nights_are_billed_as_stored_unless_missing(spark):
    stay = {"check_in": dt.date(2025, 6, 28), "check_out": dt.date(2025, 7, 1)}
    rows = table(spark, "bookings", [{**stay, "booking_id": k, "total_nights": n} for k, n in enumerate((-2, None, 0, 5))])
    assert [x[0] for x in rows.orderBy("booking_id").select(lifecycle.bill_nights("2025-07-01")).collect()] == [-2, 3, 3, 5]
