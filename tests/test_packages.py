"""Service packages against a count of all subsets.  The small table of orders is made up for the test."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from math import prod

import pytest

from conftest_shared import data_root
from innkeep.operators.packages import service_packages
from innkeep.sources.tables import Tables
from test_edge_rows import table


def check(t: Tables, one_in: int) -> int:
    known = {x.service_id for x in t.services.collect()}
    baskets: dict = {}
    for x in t.booking_services.select("booking_id", "service_id").collect():
        if x.service_id in known:
            baskets.setdefault(x.booking_id, set()).add(x.service_id)
    counts = Counter(c for b in baskets.values() for n in range(1, len(b) + 1) for c in itertools.combinations(sorted(b), n))
    wanted = {",".join(map(str, c)): (n, n / len(baskets) / prod(counts[(x,)] / len(baskets) for x in c))
              for c, n in counts.items() if len(c) > 1 and n * one_in >= len(baskets)}
    rows = service_packages(t, one_in).collect()
    assert {x.services: x.stays for x in rows} == {k: n for k, (n, _) in wanted.items()} and len(rows) == len(wanted)
    assert all(x.lift == pytest.approx(wanted[x.services][1]) for x in rows)
    return len(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_packages_of_stored_orders(spark, name):
    check(Tables(spark, os.path.join(data_root(), name)), 1000)


def test_packages_on_the_border_and_of_no_orders(spark):
    orders = [(1, 2), (1, 10), (1, 3), (1, 2), (2, 2), (2, 10), (3, 2), (4, 3), (5, 99)]
    lines = table(spark, "booking_services", [{"id": k, "booking_id": b, "service_id": s} for k, (b, s) in enumerate(orders)])
    t = Tables(spark, frames={"booking_services": lines, "services": table(spark, "services", [{"service_id": k} for k in (2, 3, 10)])})
    assert check(t, 2) == 1 and check(t, 4) == 4
    assert service_packages(t.replace(booking_services=lines.limit(0))).count() == 0
