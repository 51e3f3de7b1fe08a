"""Transactions and labels both stream in; the fact always equals the batch join of what has arrived."""

import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators.fact import fact_transactions
from cardlens.operators.staging import stage_fraud_labels, stage_transactions
from cardlens.streaming import late_labels
from cardlens.streaming.blocks import BlockTable
from cardlens.testing import rows_equal


def test_any_order_and_a_stop_part_way(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "odd")
    feeds = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("card_transactions", "fraud_labels")}
    keys = {"card_transactions": "id", "fraud_labels": "transaction_id"}
    landing = {name: str(tmp_path / name) for name in feeds}
    for path in landing.values():
        os.makedirs(path)

    def deliver(name, part):
        feeds[name].where(F.pmod(F.xxhash64(keys[name]), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(landing[name])

    def run():
        return late_labels.keep_fact_current(spark, landing["card_transactions"], landing["fraud_labels"],
                                             str(tmp_path / "table"), str(tmp_path / "checkpoint"), block_ids=2000)

    def check(fact):
        want = fact_transactions(stage_transactions(spark.read.schema(feeds["card_transactions"].schema).parquet(landing["card_transactions"])),
                                 stage_fraud_labels(spark.read.schema(feeds["fraud_labels"].schema).parquet(landing["fraud_labels"])))
        assert fact.columns == want.columns
        ok, msg = rows_equal(fact.collect(), want.collect())
        assert ok, msg

    deliver("fraud_labels", 0)  # labels before their transactions
    assert run().count() == 0
    for name, part in (("card_transactions", 0), ("card_transactions", 1), ("fraud_labels", 2)):
        deliver(name, part)
    check(run())
    deliver("fraud_labels", 1)
    deliver("card_transactions", 2)
    # The run stops after it wrote the new blocks, once before and once after they count.
    replace = BlockTable.replace
    for when in ("before", "after"):
        def stopping(self, batch_id, changed):
            if when == "after":
                replace(self, batch_id, changed)
            else:
                changed.write.mode("overwrite").partitionBy("block").parquet(f"{tmp_path}/table/rows/version={batch_id}")
            raise RuntimeError("stopped")
        monkeypatch.setattr(BlockTable, "replace", stopping)
        with pytest.raises(Exception, match="stopped"):
            run()
        monkeypatch.setattr(BlockTable, "replace", replace)
    check(run())
    deliver("card_transactions", 3)
    deliver("fraud_labels", 3)
    check(run())
    check(run())
