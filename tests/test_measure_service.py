"""The general measure service at several grains and filters, against DuckDB
over the same star views."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cardlens.operators.measures import BASE_MEASURES, measures
from cardlens.plans.model import StarModel
from cardlens.testing import rows_equal

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "cardlens", "operators", "sql")
MEASURES_SQL = """
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_value, count(*) AS txn_count,
       CAST(sum(amount) AS DOUBLE) / NULLIF(count(*), 0) AS avg_txn_value,
       count(DISTINCT client_id) AS active_customers,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT client_id), 0) AS txns_per_customer,
       count(is_fraud) AS labelled_txns, count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure"""

CASES = [
    (["mcc_group", "card_type"], lambda: F.col("channel") == "Online", ["channel"],
     "channel = 'Online'"),
    (["income_band", "channel"], lambda: F.col("mcc_group") == "Dining", ["mcc_group"],
     "mcc_group = 'Dining'"),
    (["card_brand", "year_month"], None, [], None),
    (["gender", "is_weekend", "merchant_state"], None, [], None),
]


@pytest.fixture(scope="module")
def star(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    for t in ("card_transactions", "cardholders", "payment_cards", "merchant_codes",
              "fraud_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    with open(os.path.join(SQL_DIR, "star_model_views.sql")) as fh:
        views = fh.read()
    return StarModel(spark, folder), con, views


@pytest.mark.parametrize("by,where,where_attrs,where_sql", CASES)
def test_any_grain(star, by, where, where_attrs, where_sql):
    model, con, views = star
    got = measures(model.fact, model.dims, by=by, where=where() if where else None,
                   where_attributes=where_attrs).collect()
    cols = ", ".join(by)
    filt = f"WHERE {where_sql}" if where_sql else ""
    expected = con.execute(
        f"{views} SELECT {cols}, {MEASURES_SQL} FROM enriched {filt} GROUP BY {cols}").fetchall()
    ok, msg = rows_equal(got, expected)
    assert ok, msg


def test_subset_of_measures(star):
    model, _, _ = star
    got = measures(model.fact, model.dims, by=["age_band"], names=["fraud_rate"])
    assert got.columns == ["age_band", "fraud_rate"]
    assert set(BASE_MEASURES) >= {"fraud_rate"}
