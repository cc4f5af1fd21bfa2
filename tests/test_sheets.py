"""Spreadsheet files: exact round trip of sheet rows through .xlsx and .csv files."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from conftest_shared import data_root
from innkeep.sources.sheets import read_room_sheets


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _layout(rows):
    headers = []
    for r in rows:
        for c in r["cells"]:
            if c["header"] not in headers:
                headers.append(c["header"])
    return headers


def write_xlsx(path, rows):
    """A minimal workbook: one sheet, inline strings, header in row 1."""
    headers = _layout(rows)
    sheet_rows = ['<row r="1">' + "".join(
        f'<c r="{_col(i + 1)}1" t="inlineStr"><is><t>{escape(h)}</t></is></c>'
        for i, h in enumerate(headers)) + "</row>"]
    for r in sorted(rows, key=lambda x: x["row_no"]):
        cells = {c["header"]: c["value"] for c in r["cells"]}
        sheet_rows.append(f'<row r="{r["row_no"]}">' + "".join(
            f'<c r="{_col(i + 1)}{r["row_no"]}" t="inlineStr"><is><t xml:space="preserve">'
            f'{escape(cells[h])}</t></is></c>'
            for i, h in enumerate(headers) if h in cells) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" '
                                      f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def write_csv(path, rows):
    headers = _layout(rows)
    last = max(r["row_no"] for r in rows)
    by_no = {r["row_no"]: {c["header"]: c["value"] for c in r["cells"]} for r in rows}
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(headers)
    for n in range(2, last + 1):
        cells = by_no.get(n, {})
        w.writerow([cells.get(h, "") for h in headers])
    with open(path, "w", encoding="utf-8") as f:
        f.write(buf.getvalue())


def _canon(rows):
    return sorted((r["file"], r["row_no"], tuple((c["header"], c["value"]) for c in r["cells"]))
                  for r in rows)


def test_round_trip_through_files(spark):
    src = pq.read_table(os.path.join(data_root(), "sf0.001", "room_sheet_rows.parquet")).to_pylist()
    seen, rows = set(), []
    for r in src:
        if (r["file"], r["row_no"]) not in seen:
            seen.add((r["file"], r["row_no"]))
            rows.append(r)
    work = tempfile.mkdtemp(prefix="sheets-", dir="/tmp")
    want = []
    for i, name in enumerate(sorted({r["file"] for r in rows})):
        part = [r for r in rows if r["file"] == name]
        # Each workbook's columns must be in header order for the row to round-trip.
        headers = _layout(part)
        part = [dict(r, cells=sorted(r["cells"], key=lambda c: headers.index(c["header"])))
                for r in part]
        out_name = f"book_{i}.xlsx" if i % 2 == 0 else f"book_{i}.csv"
        path = os.path.join(work, "imports", out_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        (write_xlsx if out_name.endswith(".xlsx") else write_csv)(path, part)
        want.extend(dict(r, file=f"imports/{out_name}") for r in part)
    got = [r.asDict(recursive=True) for r in read_room_sheets(spark, work).collect()]
    assert _canon(got) == _canon(want)


def test_csv_that_names_its_separator():
    # Made-up file as spreadsheet programs export it.
    from innkeep.sources.sheets import sheet_records
    for end in ("\n", "\r\n"):
        text = end.join(["sep=;", "room_number;room_type", "P1-1;Suite, large"])
        assert sheet_records("a.csv", text.encode()) == [{"file": "a.csv", "row_no": 2, "cells": [
            {"header": "room_number", "value": "P1-1"}, {"header": "room_type", "value": "Suite, large"}]}]
