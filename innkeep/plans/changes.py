"""Change jobs of ``(spark, data_dir)``.

Each job resolves one kind of request against the tables of ``data_dir``,
writes the changed tables, the new audit rows and the per-request outcomes
to a new snapshot folder under the session's shared work folder, and
returns the outcomes as read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep import AS_OF
from innkeep.operators import admission, consistency, ingest, lifecycle, masterdata, relocation
from innkeep.operators.changes import own_frames
from innkeep.sources.snapshot import ingest_snapshot as _ingest, read_outputs, write_change_set
from innkeep.sources.tables import open_tables


def _run(spark: SparkSession, data_dir: str, job, label: str, as_of: str) -> DataFrame:
    # Once everything is in the snapshot, the job's own intermediate frames can go.
    with own_frames(spark):
        folder = write_change_set(spark, job(open_tables(spark, data_dir), as_of), label)
    return read_outputs(spark, folder, "outcomes")


def admit_bookings(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, admission.admit_bookings, "admit-bookings", as_of)


def check_in_guests(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.check_in_guests, "check-in", as_of)


def check_out_billing(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.check_out_billing, "check-out", as_of)


def cancel_bookings(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.cancel_bookings, "cancel", as_of)


def extend_bookings(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.extend_bookings, "extend", as_of)


def pay_invoices(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.pay_invoices, "pay", as_of)


def apply_housekeeping(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.apply_housekeeping, "housekeeping", as_of)


def add_service_charges(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.add_service_charges, "add-charges", as_of)


def remove_service_charges(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, lifecycle.remove_service_charges, "remove-charges", as_of)


def register_customers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, masterdata.register_customers, "register", as_of)


def apply_customer_changes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, masterdata.apply_customer_changes, "customer-changes", as_of)


def apply_room_changes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, masterdata.apply_room_changes, "room-changes", as_of)


def apply_employee_changes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, masterdata.apply_employee_changes, "employee-changes", as_of)


def apply_service_changes(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The catalogue after all changes (the job's result is the new table)."""
    with own_frames(spark):
        change_set = masterdata.apply_service_changes(open_tables(spark, data_dir), as_of)
        folder = write_change_set(spark, change_set, "service-changes")
    return read_outputs(spark, folder, "services")


def room_import(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, ingest.room_import, "room-import", as_of)


def normalize_room_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_room_rows(open_tables(spark, data_dir).room_sheet_rows)


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated snapshot of the stored tables; returns its counts."""
    _, counts = _ingest(spark, data_dir)
    return counts


def import_room_files(spark: SparkSession, data_dir: str, sheets_dir: str,
                      as_of: str = AS_OF) -> DataFrame:
    """Import a folder of room spreadsheets (.xlsx or .csv) into the rooms of ``data_dir``."""
    from innkeep.sources.sheets import read_room_sheets

    with own_frames(spark):
        t = open_tables(spark, data_dir).replace(room_sheet_rows=read_room_sheets(spark, sheets_dir))
        folder = write_change_set(spark, ingest.room_import(t, as_of), "room-file-import")
    return read_outputs(spark, folder, "outcomes")


def relocate_double_bookings(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return _run(spark, data_dir, relocation.relocate_double_bookings, "relocate", as_of)


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, lambda t, as_of: consistency.quarantine_orphans(t), "quarantine", AS_OF)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, lambda t, as_of: consistency.merge_duplicate_customers(t), "merge-customers", AS_OF)
