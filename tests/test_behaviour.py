"""Customer, card and payment reports on small made-up feeds, expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cardlens.plans import jobs
from tests.fixtures import TXNS, write_feeds

T = dt.datetime


def _payment(number, ts, client, card, amount, use_chip="Online Transaction", merchant=7, mcc=5411, errors=None):
    return number, ts, client, card, amount, use_chip, merchant, "ONLINE", None, None, mcc, errors


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cohorts_keep_quiet_months(spark, tmp_path):
    rows = _rows(jobs.customer_cohort_retention(spark, write_feeds(spark, str(tmp_path))))
    d = Decimal
    assert rows == [
        ("2019-06", 0, 1, 1, 1.0, d("100.00")), ("2019-06", 1, 1, 1, 1.0, d("-20.00")),
        ("2019-06", 2, 1, 0, 0.0, d("0.00")), ("2019-06", 3, 1, 0, 0.0, d("0.00")), ("2019-06", 4, 1, 0, 0.0, d("0.00")),
        ("2019-07", 0, 1, 1, 1.0, d("300.00")), ("2019-07", 1, 1, 0, 0.0, d("0.00")),
        ("2019-07", 2, 1, 1, 1.0, d("-50.00")), ("2019-07", 3, 1, 1, 1.0, d("10.01")),
        ("2019-10", 0, 1, 1, 1.0, d("80.00"))]


def test_growth_is_split_into_its_causes(spark, tmp_path):
    feed = [_payment(1, T(2018, 10, 31, 23), 2, 20, "$100"), _payment(2, T(2018, 11, 1), 2, 20, "$150"),
            _payment(3, T(2019, 1, 1), 2, 20, "$50"), _payment(4, T(2018, 5, 1), 1, 10, "$40"),
            _payment(5, T(2019, 5, 1), 4, 10, "$30"), _payment(6, T(2019, 5, 1), 3, 30, "$7")]
    rows = {r[:3]: r[3:] for r in _rows(jobs.segment_growth_drivers(
        spark, write_feeds(spark, str(tmp_path), card_transactions=feed)))}
    d = Decimal
    assert rows == {
        ("25-34", "$30-50K", 2018): (d("100.00"), 1, 1, None, None, None, None),
        ("25-34", "$30-50K", 2019): (d("200.00"), 2, 1, d("100.00"), 0.0, 100.0, 0.0),
        ("18-24", "<$30K", 2018): (d("40.00"), 1, 1, None, None, None, None),
        ("18-24", "<$30K", 2019): (d("0.00"), 0, 0, d("-40.00"), -40.0, 0.0, 0.0),
        ("45-54", "<$30K", 2019): (d("30.00"), 1, 1, d("30.00"), 30.0, 0.0, 0.0),
        ("65+", "$100K+", 2019): (d("7.00"), 1, 1, d("7.00"), 7.0, 0.0, 0.0)}


def test_card_limits(spark, tmp_path):
    # One copied row, one month over the limit of 50, and two equal months.
    feed = [TXNS[0], TXNS[0], *TXNS[1:4], _payment(201, T(2019, 8, 2), 1, 21, "$60"), _payment(202, T(2019, 7, 2), 1, 21, "$60")]
    rows = {r.card_id: tuple(r)[4:] for r in jobs.card_limit_utilisation(
        spark, write_feeds(spark, str(tmp_path), card_transactions=feed)).collect()}
    assert rows == {
        10: (2, "2019-06", Decimal("100.00"), 0.1, 0, dt.date(2019, 7, 1)),
        20: (1, "2019-07", Decimal("300.00"), 0.06, 0, dt.date(2019, 7, 15)),
        21: (3, "2019-07", Decimal("60.00"), 1.2, 2, dt.date(2019, 9, 1)),
        30: (0, None, None, None, 0, None)}


def test_what_follows_a_failed_payment(spark, tmp_path):
    noon = T(2019, 5, 1, 12)
    day, minute = dt.timedelta(days=1), dt.timedelta(minutes=1)
    feed = [_payment(1, noon, 1, 10, "$10", errors="Bad PIN,Glitch,Bad PIN"), _payment(2, noon + day, 1, 21, "$5"),
            _payment(3, noon, 2, 20, "$20", errors="Glitch"), _payment(4, noon + day + minute, 2, 20, "$5"),
            _payment(5, noon - minute, 2, 20, "$5"), _payment(6, noon + minute, 2, 20, "$-5"),
            _payment(7, noon, 3, 30, "$30", errors="Glitch"), _payment(8, noon, 3, 30, "$5", merchant=8),
            _payment(7, noon, 3, 30, "$30", errors="Glitch")]
    rows = _rows(jobs.payment_error_recovery(spark, write_feeds(spark, str(tmp_path), card_transactions=feed)))
    assert rows == [
        ("Online", "Bad PIN", 1, Decimal("10.00"), 1, 0, 0, Decimal("0.00"), 0.0),
        ("Online", "Glitch", 3, Decimal("60.00"), 1, 1, 1, Decimal("20.00"), pytest.approx(1 / 3))]


def test_controls_count_recent_payments_of_a_card(spark, tmp_path):
    late = T(2019, 5, 1, 23)
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    feed = [_payment(1, late, 1, 10, "$1"), _payment(2, late + day, 1, 10, "$1"),  # exactly a day apart
            _payment(3, late, 2, 20, "$2"), _payment(4, late, 2, 20, "$2"),  # at the same time
            _payment(5, late, 3, 30, "$4"), _payment(6, late + hour, 3, 30, "$4"), _payment(7, late + 2 * hour, 3, 30, "$4"),
            _payment(7, late + 2 * hour, 3, 30, "$4"), _payment(8, late, 3, 30, "$-9"),
            _payment(9, late + hour, 1, 10, "$8", use_chip="Chip Transaction", mcc=5651)]
    labels = [(4, "Yes"), (7, "Yes"), (6, "No")]
    rows = {r.control: r for r in jobs.fraud_control_backtest(spark, write_feeds(
        spark, str(tmp_path), card_transactions=feed, fraud_labels=labels)).collect()}
    assert {c: (r.touched_txns, r.touched_value, r.fraud_txns) for c, r in rows.items()} == {
        "online": (7, Decimal("18.00"), 2), "velocity_2": (4, Decimal("12.00"), 2), "velocity_3": (1, Decimal("4.00"), 1),
        "merchant": (1, Decimal("8.00"), 0), "senior": (3, Decimal("12.00"), 1), "prepaid": (0, Decimal("0.00"), 0)}
    assert rows["velocity_2"].value_share == pytest.approx(12 / 26) and rows["velocity_3"].exposure_share == pytest.approx(4 / 6)
    assert (rows["velocity_2"].fraud_rate, rows["prepaid"].fraud_rate, rows["prepaid"].exposure_share) == (2 / 3, None, None)
    assert rows["online"].top_customers == 1


def test_bad_rows_go_to_the_quarantine(spark, tmp_path):
    # Faults made up for the test.
    t = TXNS[0]
    feed = [t, t, (1, *t[1:4], "$1,200", "Phone", *t[6:]), (2, t[1], 99, 98, *t[4:10], 97, None),
            (3, T(2009, 12, 31), *t[2:]), (4, *t[1:4], "$5\n", *t[5:])]
    folder = write_feeds(spark, str(tmp_path), card_transactions=feed)
    rows = {r.transaction_id: tuple(r)[1:] for r in jobs.clean_fact_load(spark, folder).collect()}
    hundred = Decimal("100.00")
    assert rows == {101: (2, hundred, False, None), 1: (1, None, None, "amount,channel"),
                    2: (1, hundred, None, "customer,card,mcc"), 3: (1, hundred, None, "date"), 4: (1, None, None, "amount")}
    out = jobs.job_path(spark, folder, "clean_load")
    assert [r.transaction_id for r in spark.read.parquet(f"{out}/fact_transactions").collect()] == [101]
    bad = spark.read.parquet(f"{out}/quarantine")
    assert {r.id: r.amount for r in bad.collect()} == {1: "$1,200", 2: "$100.00", 3: "$100.00", 4: "$5\n"}
    assert "zip" not in bad.columns


def test_report_pages(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path))
    rows = {tuple(r)[:3]: r for r in jobs.report_pages_refresh(spark, folder).collect()}
    whole = rows["executive_overview", "all", None]
    assert (whole.total_value, whole.txn_count, whole.active_customers, whole.fraud_rate) == (Decimal("420.01"), 6, 3, 0.5)
    assert whole.top_decile_value_ratio == pytest.approx(260.01 / 420.01)
    young = rows["fraud_risk", "age_band", "25-34"]
    assert (young.txn_count, young.fraud_exposure, young.top_decile_value_ratio) == (3, Decimal("250.00"), 1.0)
    assert rows["fraud_risk", "channel", "Chip"].top_decile_value_ratio == whole.top_decile_value_ratio
    # The only customer aged 45 to 54 has no transaction.
    assert not any(page == "segment_detail" for page, _, _ in rows)
