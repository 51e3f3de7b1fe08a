"""Every job with reference SQL returns exactly the rows DuckDB computes from
the same raw feeds, on the clean small tables and on the odd ones (NULLs,
repeated rows, repeated keys, orphans)."""

import os

import duckdb
import pytest

from cardlens.operators import sql as reference
from cardlens.plans import jobs
from cardlens.testing import rows_equal

FEEDS = ("card_transactions", "cardholders", "payment_cards", "merchant_codes", "fraud_labels")


def _expected(folder, name):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(reference.reference_sql(name)).fetchall()


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_matches_reference(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    ok, msg = rows_equal(got, _expected(folder, name))
    assert ok, msg
