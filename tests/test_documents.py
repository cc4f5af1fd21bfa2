"""Invoice documents against a plain-Python assembly of the same documents."""

from __future__ import annotations

import os

import pytest

import sequential as seq
from conftest_shared import data_root
from innkeep.operators.directory import lookup
from innkeep.plans import reads
from innkeep.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_invoice_documents(spark, name):
    folder = os.path.join(data_root(), name)
    s = seq.State(folder)
    lines = {}
    for line in sorted(s.lines.values(), key=lambda x: x["id"]):
        if line["service_id"] in s.services:
            lines.setdefault(line["booking_id"], []).append(
                (line["service_id"], s.services[line["service_id"]]["service_name"],
                 line["quantity"], line["price"]))

    def listed(inv):
        b = s.bookings.get(inv["booking_id"])
        return b is not None and b["customer_id"] in s.customers and b["room_id"] in s.rooms

    groups = {}
    for inv in sorted(s.invoices.values(), key=lambda x: x["invoice_id"]):
        b = s.bookings.get(inv["booking_id"])
        if b and b["booking_group_id"] is not None and b["room_id"] in s.rooms:
            r = s.rooms[b["room_id"]]
            groups.setdefault(b["booking_group_id"], []).append(
                (inv["invoice_id"], inv["booking_id"], r["room_number"], r["room_type"],
                 inv["total_amount"], inv["status"], tuple(lines.get(inv["booking_id"], []))))
    want = {}
    for inv in s.invoices.values():
        if listed(inv):
            g = s.bookings[inv["booking_id"]]["booking_group_id"]
            want[inv["invoice_id"]] = (tuple(lines.get(inv["booking_id"], [])),
                                       None if g is None else tuple(groups.get(g, [])))
    got = {}
    for r in reads.invoice_documents(spark, folder).collect():
        svc = tuple((x["service_id"], x["service_name"], x["quantity"], x["price"])
                    for x in r["services"])
        grp = None if r["group_invoices"] is None else tuple(
            (d["invoice_id"], d["booking_id"], d["room_number"], d["room_type"],
             d["total_amount"], d["status"],
             tuple((x["service_id"], x["service_name"], x["quantity"], x["price"])
                   for x in d["services"])) for d in r["group_invoices"])
        got[r["invoice_id"]] = (svc, grp)
    assert got == want


def test_generic_lookup(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, folder)
    keys = spark.createDataFrame([(1,), (2,), (10 ** 9,), (None,)], "service_id long")
    got = {r["service_id"]: (r["found"], r["service_name"])
           for r in lookup(t.services, keys, "service_id", "service_id").collect()}
    names = {r["service_id"]: r["service_name"] for r in seq.load(folder, "services")}
    assert got == {1: (True, names[1]), 2: (True, names[2]), 10 ** 9: (False, None)}
