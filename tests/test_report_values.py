"""Reports and checks over the hand-made star, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardlens.operators import quality, reports
from cardlens.plans import jobs
from cardlens.plans.model import StarModel
from cardlens.testing import rows_equal
from tests.fixtures import TXNS, write_feeds

ALL = 420.01
NO_FRAUD = (0, 0.0, None)

EXPECTED = {
    "income_band_distribution": [("$100K+", 1), ("$30-50K", 1), ("<$30K", 2)],
    "mcc_group_distribution": [("Clothing", 1), ("Dining", 1), ("Retail & Grocery", 1), ("Transport & Travel", 1)],
    "fraud_rate_reconciliation": [(50.0, 0.5, True)],
    "fact_fanout_check": [(6, 6, 0, 0)],
    "portfolio_kpis": [(D("420.01"), ALL / 6, 2.0, 0.5, D("250.00"), 260.01 / ALL)],
    "segment_drillthrough": [],
    "value_concentration": [(1, 1, D("260.01"), 3, 260.01 / ALL), (2, 1, D("80.00"), 2, 80 / ALL), (3, 1, D("80.00"), 1, 80 / ALL)],
    "fraud_by_mcc_group": [("Clothing", D("250.00"), 2, 2, 2, 1.0, D("250.00"), 2.0),
                           ("Dining", D("80.00"), 1, 1, *NO_FRAUD, 0.0),
                           ("Retail & Grocery", D("80.00"), 2, 1, *NO_FRAUD, 0.0),
                           ("Transport & Travel", D("10.01"), 1, 0, 0, None, None, None)],
    "fraud_by_card": [("card_brand,card_type", "Mastercard", "Credit", 2, 1, 1, 1.0, D("300.00")),
                      ("card_brand,card_type", "Visa", "Debit (Prepaid)", 1, 1, 1, 1.0, D("-50.00")),
                      ("card_brand,card_type", "Visa", "Debit", 2, 1, *NO_FRAUD),
                      ("card_brand,card_type", "Amex", "Credit", 1, 1, *NO_FRAUD),
                      ("card_brand", "Mastercard", None, 2, 1, 1, 1.0, D("300.00")),
                      ("card_brand", "Visa", None, 3, 2, 1, 0.5, D("-50.00")), ("card_brand", "Amex", None, 1, 1, *NO_FRAUD),
                      ("card_type", None, "Credit", 3, 2, 1, 0.5, D("300.00")),
                      ("card_type", None, "Debit (Prepaid)", 1, 1, 1, 1.0, D("-50.00")),
                      ("card_type", None, "Debit", 2, 1, *NO_FRAUD)],
    "fraud_by_age_band": [("18-24", 2, 1, *NO_FRAUD, None), ("25-34", 3, 2, 2, 1.0, D("250.00"), 1.0), ("65+", 1, 1, *NO_FRAUD, None)],
    "value_risk_overlap": [("25-34", "$30-50K", D("260.01"), 260.01 / ALL, 1.0, D("250.00"), 1.0, 1, 1),
                           ("18-24", "<$30K", D("80.00"), 80 / ALL, 0.0, None, None, 2, None),
                           ("65+", "$100K+", D("80.00"), 80 / ALL, 0.0, None, None, 2, None)],
    "value_frequencies": [("cardholders.gender", "Female", 2, False), ("cardholders.gender", "Male", 2, False),
                          ("payment_cards.has_chip", "YES", 3, False), ("payment_cards.has_chip", "NO", 1, False),
                          ("card_transactions.errors", None, 5, False),
                          ("card_transactions.errors", "Bad PIN,Insufficient Balance", 1, True)],
    "error_category_frequencies": [("Bad PIN", 1, 0, 1 / 6), ("Insufficient Balance", 1, 0, 1 / 6)],
    "measures_by_state": [("IL", D("170.01"), 4, 170.01 / 4, 3, 4 / 3, 2, 0, 0.0, None),
                          (None, D("250.00"), 2, 125.0, 1, 2.0, 2, 2, 1.0, D("250.00"))],
    "measures_by_gender": [("Female", D("160.00"), 3, 160 / 3, 2, 1.5, 2, 0, 0.0, None),
                           ("Male", D("260.01"), 3, 260.01 / 3, 1, 3.0, 2, 2, 1.0, D("250.00"))],
    "measures_by_month": [("2019-06", D("100.00"), 1, 100.0, 1, 1.0, 1, 0, 0.0, None),
                          ("2019-07", D("280.00"), 2, 140.0, 2, 1.0, 1, 1, 1.0, D("300.00")),
                          ("2019-09", D("-50.00"), 1, -50.0, 1, 1.0, 1, 1, 1.0, D("-50.00")),
                          ("2019-10", D("90.01"), 2, 45.005, 2, 1.0, 1, 0, 0.0, None)],
    "measures_by_weekday": [("Sun", True, D("50.00"), 2, 25.0, 2, 1.0, 2, 1, 0.5, D("-50.00")),
                            ("Mon", False, D("280.00"), 2, 140.0, 2, 1.0, 1, 1, 1.0, D("300.00")),
                            ("Thu", False, D("80.00"), 1, 80.0, 1, 1.0, 1, 0, 0.0, None),
                            ("Sat", True, D("10.01"), 1, 10.01, 1, 1.0, 0, 0, None, None)],
    "monthly_fraud_trend": [("2019-06", 1, 1, *NO_FRAUD, None), ("2019-07", 2, 1, 1, 1.0, D("300.00"), 1.2),
                            ("2019-09", 1, 1, 1, 1.0, D("-50.00"), -0.2), ("2019-10", 2, 1, *NO_FRAUD, None)],
    "retention_target_list": [(2, 3, D("260.01"), 26, 61.906, "25-34", "$30-50K", "Fair (580-669)")],
    "online_value_at_risk": [(1, D("260.01"), D("250.00"), 2, 250 / 260.01, D("250.00")),
                             (2, D("80.00"), D("0.00"), 0, 0.0, None), (3, D("80.00"), D("0.00"), 0, 0.0, None)],
    "customer_recency_segments": [("0-30 days", 2, D("340.01"), 4, 340.01 / ALL, 1), ("91-365 days", 1, D("80.00"), 2, 80 / ALL, 0)],
    "fraud_by_card_tenure": [("under 1 year", True, 2, 1, *NO_FRAUD, None), ("under 1 year", False, 1, 1, 1, 1.0, D("-50.00"), -0.2),
                             ("5-10 years", True, 2, 1, 1, 1.0, D("300.00"), 1.2), ("10 years or more", True, 1, 1, *NO_FRAUD, None)],
    "fraud_by_error_category": [(None, 5, 3, 1, 1 / 3, D("-50.00")), ("Bad PIN", 1, 1, 1, 1.0, D("300.00")),
                                ("Insufficient Balance", 1, 1, 1, 1.0, D("300.00"))],
    "refund_share_by_channel": [("Swipe", "2019-06", 1, 0, D("100.00"), D("0.00"), D("100.00"), 0.0),
                                ("Swipe", "2019-07", 1, 1, D("0.00"), D("-20.00"), D("-20.00"), None),
                                ("Online", "2019-07", 1, 0, D("300.00"), D("0.00"), D("300.00"), 0.0),
                                ("Online", "2019-09", 1, 1, D("0.00"), D("-50.00"), D("-50.00"), None),
                                ("Chip", "2019-10", 2, 0, D("90.01"), D("0.00"), D("90.01"), 0.0)],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")))


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, feeds, name):
    ok, msg = rows_equal(getattr(jobs, name)(spark, feeds).collect(), EXPECTED[name])
    assert ok, msg


def test_summary_rows_and_gaps(spark, feeds):
    assert {r.table_name: r.row_count for r in jobs.summary_row_counts(spark, feeds).collect()} == {
        "customer_value": 3, "monthly_trend": 4}
    gaps = {r.date_key: r.day_name for r in jobs.date_gaps(spark, feeds).collect()}
    assert len(gaps) == 3591 - 6 and gaps[dt.date(2019, 10, 6)] == "Sun" and dt.date(2019, 10, 5) not in gaps


def test_star_join_takes_the_payers_attributes(spark, feeds):
    row = next(r for r in jobs.star_join_enriched(spark, feeds).collect() if r.transaction_id == 103)
    assert (row.age_band, row.income_band, row.credit_band, row.gender) == ("25-34", "$30-50K", "Fair (580-669)", "Male")
    assert (row.card_brand, row.card_type, row.has_chip, row.mcc_group) == ("Mastercard", "Credit", True, "Clothing")
    assert (row.year_month, row.day_name, row.is_weekend) == ("2019-07", "Mon", False)


def test_column_profile_counts(spark, feeds):
    rows = {(r[0], r[1]): r.asDict() for r in jobs.column_profile(spark, feeds).collect()}
    state = rows["card_transactions", "merchant_state"]
    number = rows["card_transactions", "id"]
    assert (state["null_count"], state["distinct_count"], state["min_value"], state["max_value"]) == (2, 1, "IL", "IL")
    assert (number["null_count"], number["distinct_count"], number["min_value"], number["max_value"]) == (0, 6, "101", "106")


def test_yearly_moves_between_deciles(spark, tmp_path):
    def paid(number, year, client, amount):
        return number, dt.datetime(year, 5, 1), client, *TXNS[0][3:4], amount, *TXNS[0][5:]
    # Made up: 1 and 2 swap places, 3 leaves for a year, and 2017 has no rows.
    feed = [paid(1, 2014, 1, "$9"), paid(2, 2014, 2, "$5"), paid(3, 2014, 3, "$1"), paid(4, 2015, 1, "$5"), paid(5, 2015, 2, "$9"),
            paid(6, 2016, 3, "$9"), paid(7, 2018, 3, "$9")]
    rows = jobs.decile_migration(spark, write_feeds(spark, str(tmp_path), card_transactions=feed)).collect()
    ok, msg = rows_equal(rows, [(2014, 1, 2, 1), (2014, 2, 1, 1), (2014, 3, None, 1),
                                (2015, 1, None, 1), (2015, 2, None, 1), (2015, None, 1, 1)])
    assert ok, msg


def test_drillthrough_lists_the_segments_customers(spark, feeds):
    model = StarModel(spark, feeds)
    rows = reports.segment_drillthrough(model.customer_value, model.dim_customer, "25-34").collect()
    assert [tuple(r) for r in rows] == [(2, "25-34", "$30-50K", "Fair (580-669)", "Male", 3, D("260.01"), 86.67,
                                         dt.date(2019, 10, 5), 26, 1, 61.906)]


def test_validation_counts_bad_and_missing_text(spark, tmp_path):
    # Faults made up for the test.
    folder = write_feeds(spark, str(tmp_path), card_transactions=[TXNS[0], (*TXNS[1][:4], "$1,200", "Phone", *TXNS[1][6:])],
                         fraud_labels=[(1, "Yes"), (2, "yes"), (3, None)])
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.raw_feed_validation(spark, folder).collect()}
    assert rows["card_transactions", "amount"] == rows["card_transactions", "use_chip"] == (2, 0, 1)
    assert rows["fraud_labels", "label"] == (3, 1, 1)
    assert all(v == (4, 0, 0) for (table, _), v in rows.items() if table in ("cardholders", "payment_cards"))
    assert len(rows) == 9


def test_rates_agree_on_a_rounding_tie(spark):
    # 35 frauds in 200,000 labels are 0.0175 %, which rounds to 0.018.
    fact = spark.range(200_000).select((F.col("id") < 35).alias("is_fraud"))
    portfolio = fact.agg((F.count_if("is_fraud") / F.count("is_fraud")).alias("fraud_rate"))
    assert [tuple(r) for r in quality.fraud_rate_reconciliation(quality.label_coverage(fact), portfolio).collect()] == [(0.018, 0.000175, True)]


def test_kpis_with_rows_that_name_no_customer(spark):
    fact = spark.createDataFrame([(c, D(a), f) for c, a, f in [(1, 70, True), (1, 20, None), (2, 10, False), (None, 900, True)]],
                                 "client_id long, amount decimal(12,2), is_fraud boolean")
    kpis = reports.portfolio_kpis(fact)
    assert [tuple(r) for r in kpis.collect()] == [(D("1000.00"), 250.0, 2.0, 2 / 3, D("970.00"), 0.9)]
    assert [tuple(r) for r in reports.portfolio_kpis(fact.limit(0)).collect()] == [(None,) * 6]
