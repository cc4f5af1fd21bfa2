"""Room spreadsheets: a folder of .xlsx or .csv files as header-keyed sheet rows.

Files are listed and read by Spark (``binaryFile``); each task parses whole
workbooks with ``zipfile`` and the XML parser, so one file is the unit of
work and files spread over the cluster.  The first sheet is read; its first
row gives the headers; every later row becomes ``(file, row_no, cells)``
with ``row_no`` the sheet row number and ``cells`` the non-empty cells as
(header, text value) pairs.  Numeric zero counts as an empty cell, the way
the import treats falsy values; the text "0" is kept.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from innkeep import schemas

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"([A-Z]+)(\d+)")


def _col_index(ref: str) -> tuple[int, int]:
    m = _COL.match(ref)
    letters, row = m.group(1), int(m.group(2))
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx, row


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _cell_text(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in (None, "n"):
        num = float(v.text)
        if num == 0:
            return None
        return str(int(num)) if num.is_integer() else v.text
    if kind == "b":
        return None if v.text == "0" else "true"
    return v.text


def xlsx_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) of the first sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values = {}
        for c in row.findall("m:c", _NS):
            col, rno = _col_index(c.get("r"))
            text = _cell_text(c, shared)
            if text not in (None, ""):
                values[col] = text
        out.append((int(row.get("r")), values))
    return out


def csv_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    text, separator = content.decode("utf-8-sig"), ","
    if text.startswith("sep=") and text[5:6] in ("\r", "\n"):
        # The first line only names the separator.
        separator, text = text[4], text[5:].removeprefix("\r").removeprefix("\n")
    return [(i + 1, {j + 1: v for j, v in enumerate(rec) if v != ""})
            for i, rec in enumerate(csv.reader(io.StringIO(text), delimiter=separator))]


def sheet_records(name: str, content: bytes) -> list[dict]:
    """Header-keyed rows of one file: the first row names the columns."""
    rows = csv_rows(content) if name.lower().endswith(".csv") else xlsx_rows(content)
    if not rows:
        return []
    header_row = rows[0][1]
    out = []
    for rno, values in rows[1:]:
        cells = [{"header": header_row.get(col, ""), "value": val}
                 for col, val in sorted(values.items())]
        if cells:
            out.append({"file": name, "row_no": rno, "cells": cells})
    return out


def read_room_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every .xlsx and .csv file below ``folder`` as (file, row_no, cells) rows.

    ``file`` is the path relative to ``folder``.
    """
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{xlsx,csv,XLSX,CSV}").load(root)
             .select("path", "content"))

    def parse(batches):
        for b in batches:
            recs = []
            for path, content in zip(b["path"], b["content"]):
                rel = path.split(root, 1)[-1].lstrip("/") if root in path else path
                recs.extend(sheet_records(rel, bytes(content)))
            yield pd.DataFrame(recs, columns=["file", "row_no", "cells"])

    return files.mapInPandas(parse, schemas.ROOM_SHEET_ROWS)
