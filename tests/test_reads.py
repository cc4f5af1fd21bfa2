"""Read queries against SQL statements of the same results, run on DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import same_result
from conftest_shared import data_root, duck
from innkeep.operators import (billing, reports,
                               )
from innkeep.plans import reads


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_invoice_notices_match_sql(spark, folder):
    from innkeep.operators.billing import invoice_notices
    from innkeep.sources.tables import Tables
    ok, cols = same_result(invoice_notices(Tables(spark, folder)), duck(folder),
                           billing.INVOICE_NOTICES_SQL)
    assert ok, cols


def test_listing_order(spark, folder):
    rows = reads.list_customers(spark, folder).collect()
    ids = [r["customer_id"] for r in rows]
    assert ids == sorted(ids, reverse=True)
    top = reads.top_nationalities(spark, folder).collect()
    keys = [(-r["guest_count"], r["nationality"]) for r in top]
    assert keys == sorted(keys) and len(top) <= 5
