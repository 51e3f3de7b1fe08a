"""Plan shape: built-in expressions only, only the needed dimensions joined,
filters and column pruning reaching the scans."""

import os

import pytest

from cardlens.operators import measures
from cardlens.operators.fact import star_join
from cardlens.plans import jobs
from cardlens.plans.model import StarModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return StarModel(spark, os.path.join(data_root, "sf0.001"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for job in (jobs.fraud_by_channel, jobs.segment_value, jobs.portfolio_measures,
                jobs.monthly_trend, jobs.fk_orphans, jobs.column_profile):
        plan = _plan(job(spark, sf))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_star_join_joins_only_what_is_asked(model):
    plan = _plan(star_join(model.fact, model.dims, ["mcc_group"]))
    assert "merchant_codes" in plan
    assert "cardholders" not in plan and "payment_cards" not in plan


def test_scan_reads_only_needed_columns(model):
    plan = _plan(measures.aggregate_measures(model.fact, ["channel"], ["txn_count"]))
    scan = [line for line in plan.splitlines() if "card_transactions" in line][0]
    assert "merchant_city" not in scan and "errors" not in scan


def test_filter_reaches_the_scan(model):
    from pyspark.sql import functions as F
    df = model.transactions.where(F.col("client_id") == 1000).select("transaction_id")
    assert "PushedFilters: [IsNotNull(client_id), EqualTo(client_id,1000)]" in _plan(df)


def test_fraud_filter_refused(model):
    from pyspark.sql import functions as F
    with pytest.raises(ValueError):
        measures.measures(model.fact, model.dims, by=["is_fraud"])
    with pytest.raises(ValueError):
        measures.measures(model.fact, model.dims, where=F.col("is_fraud"),
                          where_attributes=["is_fraud"])


def test_segment_report_aggregates_before_the_customer_join(spark, data_root):
    from cardlens.operators import reports
    m = StarModel(spark, os.path.join(data_root, "sf0.001"))
    plan = reports.segment_value(m.fact, m.dims)._jdf.queryExecution().executedPlan().toString()
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin"))
                  if i >= 0)
    below_join = plan[join_at:]
    assert "HashAggregate(keys=[client_id" in below_join


def test_command_line_runner(spark, data_root, tmp_path, capsys):
    from cardlens.__main__ import available_jobs, main
    assert {"fraud_by_channel", "model_rebuild", "customer_value"} <= set(available_jobs())
    out = str(tmp_path / "out")
    main(["fraud_by_channel", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 3
