"""Whole-model rebuild: table counts, reruns, audit, and reports over the
built model agreeing with reports over the raw feeds."""

import os

from cardlens import session
from cardlens.operators import fact, reports
from cardlens.plans import jobs
from cardlens.plans.build import audit_exported_model, rebuild_model
from cardlens.plans.model import BuiltModel, StarModel
from cardlens.testing import rows_equal
from tests.fixtures import write_feeds


def test_rebuild_twice_and_audit(spark, tmp_path):
    src = write_feeds(spark, str(tmp_path / "feeds"))
    out = str(tmp_path / "build")
    first = dict(tuple(r) for r in rebuild_model(spark, src, out).collect())
    assert first == {"fact_transactions": 6, "dim_customer": 4, "dim_card": 4, "dim_mcc": 4,
                     "dim_date": 3591, "customer_value": 3, "monthly_trend": 4}
    fact_before = spark.read.parquet(out + "/model/fact_transactions").collect()
    second = dict(tuple(r) for r in rebuild_model(spark, src, out).collect())
    assert second == first
    ok, msg = rows_equal(spark.read.parquet(out + "/model/fact_transactions").collect(),
                         fact_before)
    assert ok, msg
    audit = {r.table_name: r for r in audit_exported_model(spark, out).collect()}
    assert {k: (v.row_count, v.column_count, v.sensitive_columns) for k, v in audit.items()} == {
        "fact_transactions": (6, 13, 0), "dim_customer": (4, 11, 0), "dim_card": (4, 10, 0),
        "dim_mcc": (4, 3, 0), "dim_date": (3591, 9, 0), "customer_value": (3, 8, 0),
        "monthly_trend": (4, 5, 0)}
    fact_files = os.listdir(out + "/model/fact_transactions")
    assert any(".zstd." in f for f in fact_files)
    checks = spark.read.parquet(out + "/checks/build_checks").collect()
    assert {r.check_name for r in checks} >= {"staging_row_counts", "fk_orphans", "label_coverage"}

    built, raw = BuiltModel(spark, src, out), StarModel(spark, src)
    for report in (lambda m: reports.fraud_by_channel(m.fact),
                   lambda m: reports.segment_value(m.fact, m.dims),
                   lambda m: m.customer_value):
        ok, msg = rows_equal(report(built).collect(), report(raw).collect())
        assert ok, msg


def test_publish_and_customer_filtered_ratio(spark, tmp_path):
    from pyspark.sql import functions as F

    from cardlens.operators import summaries
    from cardlens.sources.catalog import publish_build
    src = write_feeds(spark, str(tmp_path / "feeds"))
    out = str(tmp_path / "build")
    rebuild_model(spark, src, out)
    names = publish_build(spark, out, "cardlens_test_model")
    assert "cardlens_test_model.fact_transactions" in names
    assert spark.table("cardlens_test_model.fact_transactions").count() == 6
    publish_build(spark, out, "cardlens_test_model")
    m = StarModel(spark, src)
    only_25_34 = summaries.top_decile_value_ratio(m.customer_value, m.dim_customer,
                                                  F.col("age_band") == "25-34").collect()[0][0]
    assert only_25_34 == 1.0
    none_match = summaries.top_decile_value_ratio(m.customer_value, m.dim_customer,
                                                  F.col("age_band") == "65+").collect()[0][0]
    assert none_match is None


def test_replace_table_is_idempotent(spark, tmp_path):
    from cardlens.sources.catalog import replace_table
    df = spark.range(5).withColumnRenamed("id", "k")
    name = replace_table(df, "cardlens_test_db", "numbers", str(tmp_path / "numbers"))
    replace_table(df.where("k < 3"), "cardlens_test_db", "numbers", str(tmp_path / "numbers"))
    assert spark.table(name).count() == 3


def test_report_grains(spark, tmp_path):
    src = write_feeds(spark, str(tmp_path / "feeds"))
    m = StarModel(spark, src)
    by_age = reports.segment_value(m.fact, m.dims, by=["age_band"]).collect()
    assert sum(r.total_value for r in by_age) == sum(
        r.total_value for r in reports.segment_value(m.fact, m.dims).collect())
    overlap = reports.value_risk_overlap(m.fact, m.dims, by=["credit_band"])
    assert overlap.columns[0] == "credit_band"
    from cardlens.operators.profiling import column_profile
    prof = column_profile("cards", m.raw("payment_cards"), ["has_chip", "card_type"]).collect()
    assert {r.column_name for r in prof} == {"has_chip", "card_type"}


def test_uncommitted_table_is_refused(spark, tmp_path):
    import pytest

    from cardlens.sources.builds import is_complete
    src = write_feeds(spark, str(tmp_path / "feeds"))
    out = str(tmp_path / "build")
    rebuild_model(spark, src, out)
    assert is_complete(spark, out + "/model/dim_mcc")
    os.remove(os.path.join(out, "model", "dim_mcc", "_SUCCESS"))
    assert not is_complete(spark, out + "/model/dim_mcc")
    with pytest.raises(RuntimeError, match="incomplete"):
        audit_exported_model(spark, out)


def test_the_label_join_reads_few_rows_per_task(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 20_000)
    monkeypatch.setattr(jobs, "ROWS_PER_FILE", 500)
    join, read = fact.fact_transactions, []

    def watched(transactions, labels):
        read.extend(transactions.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())
        return join(transactions, labels)

    monkeypatch.setattr(fact, "fact_transactions", watched)
    built = {r.table_name: r.row_count for r in rebuild_model(spark, os.path.join(data_root, "sf0.001"), str(tmp_path)).collect()}
    assert max(read) <= 500 and sum(read) >= 3000
    assert built["fact_transactions"] >= sum(read)
