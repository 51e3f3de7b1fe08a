"""Approximate aggregates within their stated error, and the late-arrival
prefix scan against a brute-force pass."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cardlens.operators import approx
from cardlens.plans import jobs
from cardlens.schemas import RAW_TRANSACTIONS
from cardlens.streaming import late_arrivals


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _exact(sf, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{sf}/card_transactions.parquet')")
    return dict(con.execute(sql).fetchall())


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_active_customers(spark, sf):
    got = {r[0]: r[1] for r in jobs.approx_active_customers_by_month(spark, sf).collect()}
    exact = _exact(sf, "SELECT strftime(CAST(date AS DATE), '%Y-%m'), count(DISTINCT client_id) "
                       "FROM t GROUP BY 1")
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_distinct_merchants(spark, sf):
    got = {r[0]: r[1] for r in jobs.approx_distinct_merchants_by_state(spark, sf).collect()}
    exact = _exact(sf, "SELECT merchant_state, count(DISTINCT merchant_id) FROM t GROUP BY 1")
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_quantiles_positions(spark, sf):
    rows = jobs.approx_amount_quantiles_by_mcc_group(spark, sf).collect()
    m = jobs._model(spark, sf)
    enriched = (m.raw("card_transactions").select(F.col("mcc").alias("mcc_code"), "amount")
                .join(m.dim_mcc, "mcc_code", "left")
                .select("mcc_group", F.replace("amount", F.lit("$"), F.lit(""))
                        .cast("decimal(12,2)").alias("a")))
    values = {}
    for r in enriched.collect():
        values.setdefault(r.mcc_group, []).append(r.a)
    for r in rows:
        xs = sorted(values[r.mcc_group])
        n = len(xs)
        assert r.txn_count == n
        for p, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions, "estimate must be a value of the group"
            assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_decile_bounds_positions(spark, sf):
    bounds = {r.value_decile: r.lower_bound for r in
              jobs.approx_value_decile_bounds(spark, sf).collect()}
    cv = sorted(jobs._model(spark, sf).customer_value.collect(),
                key=lambda r: (-r.total_value, r.client_id))
    n = len(cv)
    for d in range(1, 11):
        members = [i + 1 for i, r in enumerate(cv) if r.value_decile == d]
        exact_pos = max(members)
        positions = [i + 1 for i, r in enumerate(cv) if r.total_value == bounds[d]]
        assert min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1
    assert [bounds[d] for d in range(1, 11)] == sorted(bounds.values(), reverse=True)


def test_decile_cut_fractions_small_n():
    assert [d for d, _ in approx.decile_cut_fractions(3)] == [1, 2, 3]
    assert len(approx.decile_cut_fractions(1219)) == 10


def test_late_arrivals_match_brute_force(spark, tmp_path):
    t0 = dt.datetime(2019, 1, 1)
    hours = [0, 5, 3, 10, 10, 2, 200, 11, 1, 205, 204, 300]  # made-up arrival sequence
    rows = [(i, t0 + dt.timedelta(hours=h), 1, 1, "$1.00",
             "Online Transaction" if i % 2 else "Chip Transaction", 1, "X", None, None, 5411, None)
            for i, h in enumerate(hours)]
    path = str(tmp_path / "feed.parquet")
    spark.createDataFrame(rows, RAW_TRANSACTIONS).coalesce(1).write.parquet(path)
    got = {r.transaction_id: r.delay_seconds for r in
           late_arrivals.arrival_delays(spark, path, block_rows=4).collect()}
    expected, progress = {}, None
    for i, h in enumerate(hours):
        expected[i] = 0 if progress is None else max(0, (progress - h) * 3600)
        progress = h if progress is None else max(progress, h)
    assert got == expected
    report = late_arrivals.late_arrival_report(
        late_arrivals.arrival_delays(spark, path, block_rows=4)).collect()
    assert sum(r.rows for r in report) == len(hours)


def test_late_arrivals_whole_feed_match_ordered_window(spark, sf):
    path = f"{sf}/card_transactions.parquet"
    got = [(r.transaction_id, r.transaction_ts, r.delay_seconds) for r in
           late_arrivals.arrival_delays(spark, path, block_rows=1000).collect()]
    con = duckdb.connect()
    expected = con.execute(f"""
        SELECT id, date,
               greatest(coalesce(date_diff('second', date,
                   max(date) OVER (ORDER BY file_row_number
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0), 0)
        FROM read_parquet('{path}', file_row_number = true)""").fetchall()
    assert sorted(got) == sorted(expected)
