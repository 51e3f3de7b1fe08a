import os

import pytest
from pyspark.sql import functions as F

from cardlens.functions import dealing
from cardlens.operators import behaviour, quality
from cardlens.plans.model import StarModel
from cardlens.plans.report_pages import refresh_pages


@pytest.fixture(autouse=True)
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)


def _transactions(spark):
    return spark.range(200).selectExpr("id AS transaction_id", "id % 3 AS card_id", "CAST(5 AS DECIMAL(12,2)) AS amount",
                                       "timestamp_ntz'2019-01-05' AS transaction_ts")


def _tasks(frame) -> list[int]:
    """How many tasks the plan deals transactions to by their id."""
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return [int(line.rpartition(", ")[2]) for line in plan.splitlines() if "RepartitionByExpression [transaction_id" in line]


def test_more_rows_go_to_more_tasks(spark):
    rows = spark.range(400).selectExpr("id DIV 2 AS key")
    tasks = [{r.key for r in part} for part in dealing.dealt_by_key(rows, "key").rdd.glom().collect()]
    assert len(tasks) == 40 and max(map(len, tasks)) < 30 and sum(map(len, tasks)) == 200


def test_fanout_check_deals_out_both_tables(spark):
    # Made up: transactions 7 and 8 have two labels; 999 is no transaction.
    labels = spark.createDataFrame([(i, False) for i in (1, 7, 7, 8, 8, 999, 999, None, None)], "transaction_id long, is_fraud boolean")
    found = quality.fact_fanout_check(_transactions(spark), labels)
    assert tuple(found.first()) == (202, 200, 2, 2) and _tasks(found) == [21]


def test_card_limits_deal_out_transactions(spark):
    cards = spark.createDataFrame([(0, 1, "Debit", None)], "card_id long, client_id long, card_type string, credit_limit decimal(12,2)")
    found = behaviour.card_limit_utilisation(_transactions(spark).union(_transactions(spark)), cards)
    assert found.first().peak_value == 67 * 5 and _tasks(found) == [40]


def test_only_large_keys_are_cut_into_slices(spark):
    # Made up: key 0 has half of the rows, 50 to 98 have two each and two rows have no key.
    rows = spark.range(200).selectExpr("id", "CASE WHEN id < 100 THEN 0 WHEN id < 198 THEN id DIV 2 END AS key")
    dealt = dealing.dealt_in_slices(rows, "key", "id", rows.where("key IS NOT NULL").groupBy("key").count())
    assert dealt.drop("_slice").exceptAll(rows).isEmpty() and dealt.count() == 200 and dealt.rdd.getNumPartitions() == 20
    slices = {r.key: r.n for r in dealt.groupBy("key").agg(F.count_distinct("_slice").alias("n")).collect()}
    assert 5 < slices.pop(0) <= 10 and slices.pop(None) <= 2 and set(slices.values()) == {1}


def test_report_pages_sum_few_customers_at_a_time(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    model = StarModel(spark, os.path.join(data_root, "sf0.001"))
    refresh_pages(model, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "page_rows")).withColumn("file", F.input_file_name())
    files = stored.groupBy("client_id").agg(F.count_distinct("file").alias("files"), F.sum("_p_txn_count").alias("size"))
    assert files.where("size <= 500 AND files > 1").isEmpty()
    assert stored.select("file").distinct().count() >= 4
    assert files.agg(F.sum("size")).first()[0] == model.fact.count()
