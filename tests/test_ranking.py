"""Global ranking and NTILE cut against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from cardlens.functions.ranking import global_row_number, ntile_of


def brute_ntile(n, buckets):
    q, m = divmod(n, buckets)
    out = []
    for b in range(1, buckets + 1):
        out += [b] * (q + 1 if b <= m else q)
    return out[:n]


@pytest.mark.parametrize("n", [1, 3, 9, 10, 11, 25, 1219])
def test_deciles_match_ntile(spark, n):
    rng = random.Random(n)
    rows = [(i, float(rng.randint(-5, 50))) for i in range(n)]  # many ties
    df = spark.createDataFrame(rows, "k long, v double").repartition(5)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "r", "n")
    got = ranked.select("k", "r", ntile_of(F.col("r"), F.col("n"), 10).alias("d")).collect()
    expected_order = [k for k, _ in sorted(rows, key=lambda kv: (-kv[1], kv[0]))]
    by_key = {r.k: (r.r, r.d) for r in got}
    assert [by_key[k][0] for k in expected_order] == list(range(1, n + 1))
    assert [by_key[k][1] for k in expected_order] == brute_ntile(n, 10)


def test_sql_ntile_agrees(spark):
    df = spark.range(1219).select(F.col("id").alias("k"), (F.col("id") % 37).alias("v"))
    ranked = global_row_number(df, [F.col("v").desc(), F.col("k")], "r", "n")
    mine = {r.k: r.d for r in ranked.select(
        "k", ntile_of(F.col("r"), F.col("n"), 10).alias("d")).collect()}
    df.createOrReplaceTempView("ntile_input")
    sql = spark.sql("SELECT k, ntile(10) OVER (ORDER BY v DESC, k) AS d FROM ntile_input")
    assert mine == {r.k: r.d for r in sql.collect()}
