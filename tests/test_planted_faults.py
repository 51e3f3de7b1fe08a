"""Every check reports a fault planted in otherwise clean feeds, and results
do not depend on how the data is partitioned."""

import datetime as dt

import pytest

from cardlens.operators import quality, summaries
from cardlens.plans.model import StarModel
from tests.fixtures import CARDS, LABELS, TXNS, write_feeds

T = dt.datetime


def _txn(i, client, card, mcc, when=T(2019, 5, 5, 12, 0), amount="$5.00"):
    return (i, when, client, card, amount, "Swipe Transaction", 1, "Town", "ST", 1.0, mcc, None)


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    # Made-up faults: unknown customer, card and merchant code, a day before
    # the calendar, a repeated label, an exact repeated transaction and a
    # repeated id whose copies differ, a card whose owner is unknown.
    txns = list(TXNS) + [
        _txn(301, 77, 10, 5411),
        _txn(302, 1, 99, 5411),
        _txn(303, 1, 10, 1234),
        _txn(304, 1, 10, 5411, when=T(2009, 12, 31, 8, 0)),
        TXNS[0],
        _txn(305, 1, 10, 5411), _txn(305, 1, 10, 5411, amount="$6.00"),
        _txn(306, 2, 10, 5411),
    ]
    labels = list(LABELS) + [(101, "No")]
    cards = list(CARDS) + [(40, 555, "Visa", "Credit", "4000000000000040", "01/2024", "111",
                            "YES", 1, "$100", "01/2015", 2016, "No")]
    folder = write_feeds(spark, str(tmp_path_factory.mktemp("faulty")), card_transactions=txns,
                         fraud_labels=labels, payment_cards=cards)
    return StarModel(spark, folder)


def test_orphan_counts(faulty):
    got = quality.fk_orphans(faulty.fact, faulty.dims).collect()[0]
    assert (got.bad_customer_fk, got.bad_card_fk, got.bad_mcc_fk, got.bad_date_fk) == (1, 1, 1, 1)


def test_fanout_reported(faulty):
    r = quality.fact_fanout_check(faulty.transactions, faulty.labels).collect()[0]
    assert r == quality.fact_fanout_check(faulty.transactions, faulty.labels, faulty.fact).collect()[0]
    # Transaction 101 arrives twice and has two label rows: 2 x 2 fact rows.
    assert (r.transaction_rows, r.fact_rows, r.extra_rows, r.repeated_label_ids) == (14, 16, 2, 1)
    dup = quality.duplicate_label_ids(faulty.raw("fraud_labels"),
                                      faulty.raw("card_transactions")).collect()
    assert [(d.transaction_id, d.copies, d.distinct_labels, d.matched) for d in dup] == [
        (101, 2, 1, True)]


def test_duplicate_transactions(faulty):
    rows = {r.transaction_id: r for r in
            quality.duplicate_transaction_ids(faulty.raw("card_transactions")).collect()}
    assert set(rows) == {101, 305}
    assert rows[101].identical and str(rows[101].extra_value) == "100.00"
    assert not rows[305].identical and rows[305].extra_value is None


def test_card_checks(faulty):
    orphans = quality.card_owner_orphans(faulty.dim_card, faulty.dim_customer,
                                         faulty.transactions).collect()
    assert [(o.card_id, o.client_id, o.txn_count) for o in orphans] == [(40, 555, 0)]
    mismatch = quality.card_client_mismatch(faulty.transactions, faulty.dim_card).collect()
    assert sorted((m.client_id, m.card_id, m.owner_client_id, m.txn_count) for m in mismatch) == [
        (2, 10, 1, 1), (77, 10, 1, 1)]


def test_row_count_check_reports_mismatch(spark, faulty):
    r = {x.table_name: x for x in quality.row_count_check(
        spark, faulty.staged_tables(), {"transactions": 6, "users": 4}).collect()}
    assert (r["transactions"].row_count, r["transactions"].matches) == (14, False)
    assert r["users"].matches is True and r["cards"].matches is None


def test_deciles_do_not_depend_on_partitioning(spark, faulty):
    results = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(map(tuple, summaries.customer_value(
                faulty.fact.repartition(int(parts))).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_value_netting_to_zero_gives_null_shares(spark, tmp_path):
    from cardlens.operators import reports
    # Made-up feed: a payment and its full refund, so all value nets to zero.
    txns = [_txn(401, 1, 10, 5411, amount="$50.00"), _txn(402, 2, 20, 5411, amount="$-50.00")]
    folder = write_feeds(spark, str(tmp_path / "zero"), card_transactions=txns)
    m = StarModel(spark, folder)
    shares = [r.pct_of_total_value for r in m.customer_value.collect()]
    assert shares == [None, None]
    seg = reports.segment_value(m.fact, m.dims).collect()
    assert all(r.value_share is None for r in seg)
    ratio = summaries.top_decile_value_ratio(m.customer_value).collect()[0][0]
    assert ratio is None


def test_null_keys_are_orphans_and_unlabelled_groups_have_null_rates(spark, tmp_path):
    from cardlens.operators import reports
    # Made-up rows: one with every key NULL, and no labels at all.
    txns = [_txn(501, None, None, None), _txn(502, 1, 10, 5411)]
    folder = write_feeds(spark, str(tmp_path / "nulls"), card_transactions=txns, fraud_labels=[])
    m = StarModel(spark, folder)
    got = quality.fk_orphans(m.fact, m.dims).collect()[0]
    assert (got.bad_customer_fk, got.bad_card_fk, got.bad_mcc_fk, got.bad_date_fk) == (1, 1, 1, 0)
    rows = reports.fraud_by_channel(m.fact).collect()
    assert [(r.labelled_txns, r.fraud_rate, r.fraud_exposure) for r in rows] == [(0, None, None)]
    assert m.customer_value.count() == 1
