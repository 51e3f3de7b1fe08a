"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

import os

from pyspark.sql import functions as F

from cardlens.operators import summaries
from cardlens.plans.model import StarModel
from cardlens.streaming import jobs as streams
from cardlens.testing import rows_equal
from tests.fixtures import write_feeds


def _split_feed(spark, src_dir, landing, parts):
    """Deliver the transaction feed as ``parts`` files in arrival order."""
    raw = spark.read.parquet(os.path.join(src_dir, "card_transactions.parquet"))
    ordered = raw.withColumn("_slot", F.pmod(F.col("id"), F.lit(parts)))
    files = []
    for slot in range(parts):
        path = os.path.join(landing + "_staging", f"slot={slot}")
        ordered.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _deliver(file_dir, landing, name):
    os.makedirs(landing, exist_ok=True)
    part = [f for f in os.listdir(file_dir) if f.endswith(".parquet")][0]
    os.link(os.path.join(file_dir, part), os.path.join(landing, name))


def test_restart_resumes_without_loss_or_duplication(spark, tmp_path):
    src = write_feeds(spark, str(tmp_path / "feeds"))
    landing = str(tmp_path / "landing")
    files = _split_feed(spark, src, landing, 3)
    labels = os.path.join(src, "fraud_labels.parquet")
    work = str(tmp_path / "work")
    # First run sees two of three files, one file per micro-batch.
    _deliver(files[0], landing, "f0.parquet")
    _deliver(files[1], landing, "f1.parquet")
    args = dict(max_files_per_trigger=1)
    fact1 = streams.append_fact(spark, landing, labels, work + "/fact", work + "/fact_ck", **args)
    months1 = streams.monthly_totals(spark, landing, work + "/m", work + "/m_ck", **args)
    assert fact1.count() < 6
    # The rest arrives; the same jobs restarted on the same folders resume.
    _deliver(files[2], landing, "f2.parquet")
    for _ in range(2):
        fact = streams.append_fact(spark, landing, labels, work + "/fact", work + "/fact_ck", **args)
        months = streams.monthly_totals(spark, landing, work + "/m", work + "/m_ck", **args)
        daily = streams.channel_daily_fraud(spark, landing, labels, work + "/d", work + "/d_ck",
                                            **args)
        customers = streams.customer_totals(spark, landing, labels, work + "/c", work + "/c_ck",
                                            **args)
    model = StarModel(spark, src)
    ok, msg = rows_equal(fact.collect(), model.fact.collect())
    assert ok, msg
    batch_months = summaries.monthly_trend(model.fact).select(
        "year_month", "monthly_value", "monthly_txns")
    ok, msg = rows_equal(months.collect(), batch_months.collect())
    assert ok, msg
    assert months1.count() >= 1
    batch_daily = model.fact.groupBy("date_key", "channel").agg(
        F.count("*"), F.count("is_fraud"), F.count_if("is_fraud"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))))
    ok, msg = rows_equal(daily.collect(), batch_daily.collect())
    assert ok, msg
    batch_customers = model.customer_value.select("client_id", "txn_count", "total_value",
                                                  "last_txn_date")
    ok, msg = rows_equal(customers.collect(), batch_customers.collect())
    assert ok, msg


def test_stream_fails_on_unreadable_money(spark, tmp_path):
    import pytest
    from tests.fixtures import TXNS
    bad = [TXNS[0][:4] + ("$1,200",) + TXNS[0][5:]]
    src = write_feeds(spark, str(tmp_path / "feeds"), card_transactions=bad)
    with pytest.raises(Exception, match="unreadable money"):
        streams.append_fact(spark, os.path.join(src, "card_transactions.parquet"),
                            os.path.join(src, "fraud_labels.parquet"),
                            str(tmp_path / "fact"), str(tmp_path / "ck"))


def test_bucketed_labels_give_the_same_fact(spark, tmp_path):
    src = write_feeds(spark, str(tmp_path / "feeds"))
    labels = streams.bucket_labels(spark, os.path.join(src, "fraud_labels.parquet"),
                                   "cardlens_test_streams", "labels_bucketed", 4,
                                   str(tmp_path / "labels_bucketed"))
    fact = streams.append_fact(spark, os.path.join(src, "card_transactions.parquet"), labels,
                               str(tmp_path / "fact"), str(tmp_path / "ck"))
    ok, msg = rows_equal(fact.collect(), StarModel(spark, src).fact.collect())
    assert ok, msg


def test_empty_landing_folder(spark, tmp_path):
    src = write_feeds(spark, str(tmp_path / "feeds"))
    landing = tmp_path / "landing"
    landing.mkdir()
    labels = os.path.join(src, "fraud_labels.parquet")
    work = str(tmp_path / "work")
    fact = streams.append_fact(spark, str(landing), labels, work + "/f", work + "/f_ck")
    months = streams.monthly_totals(spark, str(landing), work + "/m", work + "/m_ck")
    assert fact.count() == 0 and months.count() == 0
    assert months.columns == ["year_month", "monthly_value", "monthly_txns"]
