"""Deliveries taken into a finished build: the same tables as one whole build,
whatever stops on the way, and reports that read them."""

import pytest
from pyspark.sql import functions as F

from cardlens.plans import jobs, refresh
from cardlens.plans.build import audit_exported_model, rebuild_model
from cardlens.plans.model import BuiltModel, StarModel
from cardlens.sources.builds import delivery_folders
from cardlens.sources.catalog import publish_build
from cardlens.sources.raw import read_feeds
from cardlens.testing import rows_equal
from tests.fixtures import write_feeds

TABLES = ("transactions", "users", "cards", "mcc", "labels", "dim_customer", "dim_card", "dim_mcc",
          "dim_date", "fact", "customer_value", "monthly_trend")


def parts_of(feeds, n):
    """The transaction feed cut into ``n`` deliveries by id, each with the other feeds whole."""
    rows = feeds["card_transactions"]
    return [feeds | {"card_transactions": rows.where(F.pmod("id", F.lit(n)) == i)} for i in range(n)]


def assert_whole(spark, src, out):
    whole, now = StarModel(spark, src), BuiltModel(spark, src, out)
    for name in TABLES:
        expected, got = getattr(whole, name), getattr(now, name)
        assert dict(got.dtypes) == dict(expected.dtypes), name
        ok, msg = rows_equal(got.collect(), expected.select(*got.columns).collect())
        assert ok, f"{name}: {msg}"


def test_deliveries_add_up_and_reports_read_them(spark, tmp_path):
    src, out = write_feeds(spark, str(tmp_path / "feeds")), str(tmp_path / "build")
    first, second, third = parts_of(read_feeds(spark, src), 3)
    with pytest.raises(RuntimeError, match="no finished build"):
        refresh.refresh_model(spark, first, "early", out)
    rebuild_model(spark, src, out, feeds=first)
    refresh.refresh_model(spark, second, "second", out)
    report = sorted(refresh.refresh_model(spark, third, "third", out).collect())
    assert_whole(spark, src, out)
    # A delivery taken in before changes nothing and reports the same.
    assert sorted(refresh.refresh_model(spark, third, "third", out).collect()) == report
    assert len(delivery_folders(spark, out)[0]) == 2

    whole = jobs.fraud_by_channel(spark, src).collect()
    with jobs.reading_build(out):
        ok, msg = rows_equal(jobs.fraud_by_channel(spark, src).collect(), whole)
    assert ok, msg
    rows = StarModel(spark, src).fact.count()
    assert {r.table_name: r.row_count for r in audit_exported_model(spark, out).collect()}["fact_transactions"] == rows
    for _ in range(2):
        publish_build(spark, out, "cardlens_refreshed")
        assert spark.table("cardlens_refreshed.fact_transactions").count() == rows
    # A new build starts over, without the deliveries of the one before.
    rebuild_model(spark, src, out)
    assert_whole(spark, src, out)
    publish_build(spark, out, "cardlens_refreshed")
    assert spark.table("cardlens_refreshed.fact_transactions").count() == rows


def test_stopped_between_writes_and_started_again(spark, tmp_path, monkeypatch):
    src, out = write_feeds(spark, str(tmp_path / "feeds")), str(tmp_path / "build")
    first, second = parts_of(read_feeds(spark, src), 2)
    rebuild_model(spark, src, out, feeds=first)
    write, written = refresh.write_table, []

    class Stopped(Exception):
        pass

    def refresh_until(last):
        def stopping(table, path, *args):
            # Until the last write, readers see the build as it was.
            assert delivery_folders(spark, out)[0] == []
            if len(written) == last:
                raise Stopped
            written.append(path)
            return write(table, path, *args)

        written.clear()
        monkeypatch.setattr(refresh, "write_table", stopping)
        refresh.refresh_model(spark, second, "second", out)

    for last in (1, 7, 14):
        with pytest.raises(Stopped):
            refresh_until(last)
    refresh_until(None)
    assert len(written) == 15 and written[-1].endswith("/report")
    assert_whole(spark, src, out)
