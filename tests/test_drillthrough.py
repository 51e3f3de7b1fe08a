import os

from pyspark.sql import functions as F

from cardlens.plans.model import StarModel
from cardlens.operators.approx import customers_kept_between_months, monthly_customer_sketches
from cardlens.sources.drillthrough import export_for_drillthrough
from cardlens.testing import rows_equal


def test_one_customer_or_day_lies_in_few_files(spark, data_root, tmp_path):
    path = str(tmp_path / "export")
    for tables in ("odd", "sf0.001"):  # the second export replaces the first
        fact = StarModel(spark, os.path.join(data_root, tables)).fact
        files = export_for_drillthrough(fact, path).collect()
        stored = spark.read.parquet(path)
        ok, msg = rows_equal(stored.select(F.xxhash64(*stored.columns)).collect(), fact.select(F.xxhash64(*fact.columns)).collect())
        assert ok, msg
        assert len(files) >= 64 and sum(f.row_count for f in files) == fact.count()
        for column in ("client_id", "date_key"):
            values = [r[0] for r in fact.select(column).distinct().dropna().collect()]
            opened = sum(f[f"first_{column}"] <= v <= f[f"last_{column}"] for v in values for f in files if f[f"first_{column}"] is not None)
            assert opened / len(values) <= len(files) / 4, (tables, column, opened / len(values), len(files))


def test_export_of_few_rows(spark, data_root, tmp_path):
    fact = StarModel(spark, os.path.join(data_root, "sf0.001")).fact
    assert sum(f.row_count for f in export_for_drillthrough(fact.limit(3), str(tmp_path / "few")).collect()) == 3
    assert export_for_drillthrough(fact.limit(0), str(tmp_path / "none")).collect() == []


def test_customers_kept_are_within_the_stated_error(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.01", "card_transactions.parquet"))
    active = {}
    for month, client in feed.select(F.date_format("date", "yyyy-MM"), "client_id").distinct().collect():
        active.setdefault(month, set()).add(client)
    found = customers_kept_between_months(monthly_customer_sketches(feed)).collect()
    assert len(found) == len(active) * (len(active) - 1) // 2
    for r in found:
        then, now = active[r.from_month], active[r.to_month]
        assert abs(r.from_customers - len(then)) <= 0.05 * len(then) and abs(r.kept_customers - len(then & now)) <= 0.05 * len(then | now)
        assert r.from_month < r.to_month and (len(then | now) >= 100 or (r.from_customers, r.kept_customers) == (len(then), len(then & now)))
