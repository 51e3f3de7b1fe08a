"""The whole star on a hand-made fixture whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cardlens.operators import measures, quality, reports, summaries
from cardlens.plans.model import StarModel
from tests.fixtures import write_feeds


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = write_feeds(spark, str(tmp_path_factory.mktemp("golden")))
    return StarModel(spark, folder)


def test_dim_customer_bands_and_ratio(model):
    rows = {r.client_id: r for r in model.dim_customer.collect()}
    assert (rows[1].age_band, rows[1].income_band, rows[1].credit_band) == (
        "18-24", "<$30K", "Poor (<580)")
    assert (rows[2].age_band, rows[2].income_band, rows[2].credit_band) == (
        "25-34", "$30-50K", "Fair (580-669)")
    assert (rows[3].age_band, rows[3].income_band, rows[3].credit_band) == (
        "65+", "$100K+", "Excellent (800+)")
    assert (rows[4].age_band, rows[4].income_band, rows[4].credit_band) == (
        "45-54", "<$30K", "Good (670-739)")
    # 4350 / 30000 = 0.145 exactly: half away from zero gives 0.15.
    assert [rows[i].debt_to_income for i in (1, 2, 3, 4)] == [0.5, 0.15, 0.0, None]


def test_dim_card_tenure(model):
    rows = {r.card_id: r.account_tenure_years for r in model.dim_card.collect()}
    assert rows == {10: 0.1, 20: 9.8, 21: -0.2, 30: 17.2}
    assert "card_number" not in model.dim_card.columns and "cvv" not in model.dim_card.columns


def test_fact_keeps_three_label_states(model):
    rows = {r.transaction_id: r.is_fraud for r in model.fact.collect()}
    assert rows == {101: False, 102: None, 103: True, 104: True, 105: False, 106: None}


def test_customer_value(model):
    rows = sorted(tuple(r) for r in model.customer_value.collect())
    assert rows == [
        (1, 2, Decimal("80.00"), 40.0, dt.date(2019, 7, 1), 122, 2, 19.047),
        (2, 3, Decimal("260.01"), 86.67, dt.date(2019, 10, 5), 26, 1, 61.906),
        (3, 1, Decimal("80.00"), 80.0, dt.date(2019, 10, 31), 0, 3, 19.047),
    ]


def test_monthly_trend_skips_empty_months(model):
    rows = sorted(tuple(r) for r in model.monthly_trend.collect())
    assert rows == [
        ("2019-06", Decimal("100.00"), 1, Decimal("100.00"), 100.0),
        ("2019-07", Decimal("280.00"), 2, Decimal("380.00"), 190.0),
        ("2019-09", Decimal("-50.00"), 1, Decimal("330.00"), 110.0),
        ("2019-10", Decimal("90.01"), 2, Decimal("420.01"), 106.67),
    ]


def test_portfolio_measures(model):
    r = measures.aggregate_measures(model.fact).collect()[0]
    assert r.total_value == Decimal("420.01") and r.txn_count == 6
    assert r.avg_txn_value == pytest.approx(70.001667, rel=1e-6)
    assert (r.active_customers, r.txns_per_customer) == (3, 2.0)
    assert (r.labelled_txns, r.fraud_txns, r.fraud_rate) == (4, 2, 0.5)
    assert r.fraud_exposure == Decimal("250.00")


def test_top_decile_figures(model):
    assert summaries.top_decile_share(model.customer_value).collect()[0][0] == 61.9
    ratio = summaries.top_decile_value_ratio(model.customer_value).collect()[0][0]
    assert ratio == pytest.approx(0.619057, rel=1e-5)


def test_checks_on_clean_fixture(model):
    cov = quality.label_coverage(model.fact).collect()[0]
    assert tuple(cov) == (4, 2, 50.0)
    assert tuple(quality.fk_orphans(model.fact, model.dims).collect()[0]) == (0, 0, 0, 0)
    inactive = quality.inactive_customers(model.dim_customer, model.transactions).collect()[0]
    assert tuple(inactive) == (4, 1, 0.25)
    orphans = quality.orphan_labels(model.labels, model.transactions).collect()
    assert [(r.transaction_id, r.label_rows, r.fraud_rows) for r in orphans] == [(999, 1, 1)]


def test_fraud_by_channel_shares(model):
    rows = {r.channel: r for r in reports.fraud_by_channel(model.fact).collect()}
    assert rows["Online"].fraud_rate == 1.0 and rows["Online"].exposure_share == 1.0
    assert rows["Chip"].fraud_rate == 0.0 and rows["Chip"].fraud_exposure is None
    assert rows["Swipe"].labelled_txns == 1
    assert sum(r.volume_share for r in rows.values()) == pytest.approx(1.0)


def test_segment_rollup_totals(model):
    rows = reports.segment_value_rollup(model.fact, model.dims).collect()
    by_subset = {}
    for r in rows:
        by_subset.setdefault(r.grouped_by, Decimal(0))
        by_subset[r.grouped_by] += r.total_value
    assert len(by_subset) == 8
    assert set(by_subset.values()) == {Decimal("420.01")}
