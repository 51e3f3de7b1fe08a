"""Customer values and card sessions after each delivery equal a computation over all rows."""

import os

from pyspark.sql import functions as F

from cardlens.operators.fact import fact_transactions
from cardlens.operators.staging import stage_fraud_labels, stage_transactions
from cardlens.operators.summaries import customer_value
from cardlens.streaming import jobs as streams
from cardlens.streaming.sessions import card_sessions
from cardlens.testing import rows_equal


def sessions_of(rows, minutes=60):
    """Sessions of (card, time, id, merchant, amount), walking through each card's payments."""
    found, last = [], None
    for card, at, _, merchant, amount in sorted(set(rows)):
        if last is None or last[0] != card or (at - last[2]).total_seconds() > minutes * 60:
            last = [card, at, at, 0, set(), 0]
            found.append(last)
        last[2], last[3], last[5] = at, last[3] + 1, last[5] + amount
        last[4].add(merchant)
    return [(c, start, end, n, len(merchants), value) for c, start, end, n, merchants, value in found]


def test_after_each_delivery(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    feed, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("card_transactions", "fraud_labels"))
    # One card pays on around midnight; the payments between come last.
    busy = (feed.limit(1).select("*", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("n"))
            .withColumn("date", F.expr("timestamp_ntz'2015-05-05 22:30:00' + make_dt_interval(0, 0, n * 30)"))
            .withColumn("id", F.expr("990000000 + 3 * n + if(n BETWEEN 3 AND 5, 2, 0)")))
    feed = feed.unionByName(busy.drop("n"))
    landing, work = str(tmp_path / "landing"), str(tmp_path)
    os.makedirs(landing)
    for part in range(3):
        feed.where(F.pmod("id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        so_far = stage_transactions(spark.read.schema(feed.schema).parquet(landing))
        want = customer_value(fact_transactions(so_far, stage_fraud_labels(labels)))
        values = streams.customer_value(spark, landing, os.path.join(folder, "fraud_labels.parquet"), f"{work}/values", f"{work}/values_ck")
        assert values.columns == want.columns
        ok, msg = rows_equal(values.collect(), want.collect())
        assert ok, msg
        sessions = card_sessions(spark, landing, f"{work}/sessions", f"{work}/sessions_ck")
        rows = [tuple(r) for r in so_far.select("card_id", "transaction_ts", "transaction_id", "merchant_id", "amount").collect()]
        ok, msg = rows_equal(sessions.collect(), sessions_of(rows))
        assert ok, msg
