"""Room spreadsheet import: normalising sheet rows and upserting rooms by number.

Sheet rows arrive as (file, row_no, cells) with the header text of every
non-empty cell.  Header aliases, Vietnamese status labels and defaults are
resolved with column expressions.  The upsert is row by row in (file,
row_no) order; since the first row of a new number inserts and every later
row updates, the counts and the final values follow from per-number
minimums and ``max_by`` picks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.changes import ChangeSet, materialize, with_new_ids
from innkeep.operators.directory import sheet_cell, sheet_field
from innkeep.schemas import MONEY
from innkeep.sources.tables import Tables

# Header aliases, first match wins: room number, room type, nightly price, status.
NUMBER_HEADERS = ("Số phòng", "room_number")
TYPE_HEADERS = ("Loại phòng", "room_type")
PRICE_HEADERS = ("Giá phòng", "price", "Giá/đêm")
STATUS_HEADERS = ("Trạng thái", "status")
ROW_NUMBER_HEADER = "STT"
SEPARATOR = "sep=,"

# Status labels of the sheets: empty, occupied, reserved, under maintenance.
STATUS_LABELS = {"Trống": "available", "Đang ở": "checked_in", "Đã đặt": "booked",
                 "Bảo trì": "maintenance"}

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _map_status(raw: Column) -> Column:
    trimmed = E.ws_trim(raw)
    out = None
    for label, status in STATUS_LABELS.items():
        cond = trimmed == F.lit(label)
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return F.when(raw.isNull(), F.lit("available")).otherwise(out.otherwise(trimmed))


def normalize_room_rows(rows: DataFrame) -> DataFrame:
    """Typed room rows from raw sheet rows; separator artefact rows are skipped."""
    sep_row = (F.exists("cells", lambda c: c["header"].eqNullSafe(ROW_NUMBER_HEADER)
                        & c["value"].eqNullSafe(SEPARATOR))
               | F.exists("cells", lambda c: c["header"].eqNullSafe(SEPARATOR))
               | F.coalesce(sheet_cell(NUMBER_HEADERS[0]).contains("sep="), F.lit(False)))
    price_raw = sheet_field(PRICE_HEADERS)
    price = (F.when(price_raw.isNull(), F.lit(0).cast(MONEY))
             .when(price_raw.rlike(PLAIN_DECIMAL), price_raw.try_cast(MONEY)))
    out = rows.filter(~sep_row).select(
        "file", "row_no", sheet_field(NUMBER_HEADERS).alias("room_number"),
        sheet_field(TYPE_HEADERS).alias("room_type"), price.alias("price"),
        _map_status(sheet_field(STATUS_HEADERS)).alias("status"))
    valid = (F.col("room_number").isNotNull() & F.col("room_type").isNotNull()
             & F.col("price").isNotNull())
    return out.withColumn("valid", valid)


def room_import(t: Tables, as_of: str) -> ChangeSet:
    """Upsert rooms from sheet rows by room number; counts per file."""
    rows = materialize(normalize_room_rows(t.room_sheet_rows.dropDuplicates(["file", "row_no"]))
                       .withColumn("key", F.lower(E.ws_trim("room_number"))))
    valid = rows.filter("valid")
    stored = (t.rooms.select(F.lower(E.ws_trim("room_number")).alias("key"), "room_id")
              .groupBy("key").agg(F.min("room_id").alias("room_id")))
    order = F.struct("file", "row_no")
    per_key = (valid.groupBy("key")
               .agg(F.min(order).alias("first"),
                    F.max_by(F.struct("room_type", "price", "status"), order).alias("last")))
    per_key = materialize(per_key.join(stored, "key", "left"))
    marked = (rows.join(per_key.select("key", "first", F.col("room_id").isNotNull()
                                       .alias("stored")), "key", "left"))
    inserting = F.col("valid") & ~F.col("stored") & (order == F.col("first"))
    counts = marked.groupBy("file").agg(
        F.count_if(inserting).alias("inserted"),
        F.count_if(F.col("valid") & ~inserting).alias("updated"),
        F.count_if(~F.col("valid")).alias("failed"))
    # A file whose rows were all skipped is reported too.
    counts = t.room_sheet_rows.select("file").distinct().join(counts, "file", "left").fillna(0)
    # Updates of stored rooms: type, price and status of the last row of the number.
    upd = per_key.filter(F.col("room_id").isNotNull()).select(
        "room_id", F.col("last.room_type").alias("_t"), F.col("last.price").alias("_p"),
        F.col("last.status").alias("_s"), F.lit(True).alias("_hit"))
    r = t.rooms.join(upd, "room_id", "left")
    new_values = {"room_type": "_t", "price": "_p", "status": "_s"}
    updated = r.select(*[F.when(F.col("_hit"), F.col(new_values[c])).otherwise(F.col(c)).alias(c)
                         if c in new_values else F.col(c) for c in t.rooms.columns])
    fresh = (per_key.filter(F.col("room_id").isNull())
             .join(valid.select("key", "file", "row_no", "room_number"), "key")
             .filter(F.struct("file", "row_no") == F.col("first"))
             .select("file", "row_no", E.ws_trim("room_number").alias("room_number"),
                     F.col("last.room_type").alias("room_type"), F.col("last.price").alias("price"),
                     F.col("last.status").alias("status")))
    fresh = with_new_ids(fresh, t.rooms, "room_id", ["file", "row_no"])
    fresh = fresh.select("room_id", "room_number", "room_type", "price",
                         F.lit(None).cast("string").alias("image"),
                         F.lit(None).cast("string").alias("services"), "status")
    return ChangeSet(counts, {"rooms": updated.unionByName(fresh)})
