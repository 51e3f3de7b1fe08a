"""No row of a feed is lost or misread on its way in."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardlens.functions.parsing import money
from cardlens.operators import quality
from cardlens.plans import jobs
from cardlens.plans.build import rebuild_model
from cardlens.session import job_path
from tests.fixtures import MCC, TXNS, write_feeds


def test_streams_read_folder_and_file_feeds_of_any_age(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path / "folder"))
    single = tmp_path / "single"
    shutil.copytree(folder, single, ignore=shutil.ignore_patterns("card_transactions.parquet"))
    feed = os.path.join(folder, "card_transactions.parquet")
    part = next(f for f in os.listdir(feed) if f.endswith(".parquet"))
    shutil.copy(os.path.join(feed, part), single / "card_transactions.parquet")
    for source in (folder, str(single)):
        assert jobs.streaming_fact_append(spark, source).count() == len(TXNS)
        assert jobs.streaming_monthly_trend(spark, source).count() == 4
        assert jobs.streaming_customer_totals(spark, source).count() == 3
    shutil.copy(os.path.join(feed, part), os.path.join(feed, "later.parquet"))
    os.utime(os.path.join(feed, "later.parquet"), (0, 0))
    assert jobs.streaming_fact_append(spark, folder).count() == 2 * len(TXNS)


def test_money_is_exact(spark):
    texts = spark.createDataFrame([("$1.50",), ("$-7",), ("$2.500",), (None,)], "raw string")
    assert [None if r.m is None else str(r.m) for r in texts.select(money(F.col("raw")).alias("m")).collect()] == [
        "1.50", "-7.00", "2.50", None]
    with pytest.raises(Exception, match="unreadable money"):
        spark.createDataFrame([("$1.005",)], "raw string").select(money(F.col("raw"))).collect()


def test_a_line_break_after_a_value_breaks_the_rule(spark):
    row = spark.createDataFrame([("$5.00\n", "01/2020\n", "$5.00", "01/2020")], "a string, b string, c string, d string").select(
        quality._breaks_rule(F.col("a"), "money"), quality._breaks_rule(F.col("b"), "month"),
        quality._breaks_rule(F.col("c"), "money"), quality._breaks_rule(F.col("d"), "month")).first()
    assert tuple(row) == (True, True, False, False)


def test_orphans_per_dimension(spark, tmp_path):
    # Customer 9, card 99 and code 1 are unknown; one row has no code, one lies before the calendar.
    changed = [TXNS[0][:2] + (9,) + TXNS[0][3:], TXNS[1][:3] + (99,) + TXNS[1][4:], TXNS[2][:10] + (1,) + TXNS[2][11:],
               TXNS[3][:10] + (None,) + TXNS[3][11:], (TXNS[4][0], TXNS[4][1].replace(year=2001), *TXNS[4][2:]), TXNS[5]]
    folder = write_feeds(spark, str(tmp_path / "feeds"), card_transactions=changed)
    row = jobs.fk_orphans(spark, folder).first()
    assert (row.bad_customer_fk, row.bad_card_fk, row.bad_mcc_fk, row.bad_date_fk) == (1, 1, 2, 1)


def test_reports_read_a_finished_build(spark, tmp_path):
    folder, build = write_feeds(spark, str(tmp_path / "feeds")), str(tmp_path / "build")
    rebuild_model(spark, folder, build)
    for report in (jobs.fraud_by_channel, jobs.segment_value, jobs.mcc_group_distribution):
        direct = sorted(map(str, report(spark, folder).collect()))
        with jobs.reading_build(build):
            built = report(spark, folder)
        assert sorted(map(str, built.collect())) == direct
        assert not any("fraud_labels" in f or folder in f for f in built.inputFiles())
    assert len(MCC) == 4
