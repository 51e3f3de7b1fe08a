import datetime as dt
import os
import random
from decimal import Decimal as D

from cardlens.operators.refunds import match_refunds, served
from cardlens.plans.model import StarModel


def one_by_one(rows):
    """Serve refunds in order, looking at every earlier payment."""
    rows, taken, found = sorted(set(rows), key=lambda r: (r[1], r[0])), set(), set()
    for i, (number, at, card, merchant, amount) in enumerate(rows):
        if amount < 0:
            fits = [p for p in rows[:i] if p[2:4] == (card, merchant) and p[4] >= -amount and p[0] not in taken]
            payment = fits[-1] if fits else (None,) * 5
            taken.add(payment[0])
            found.add((number, card, merchant, amount, payment[0], payment[4], fits and (at.date() - payment[1].date()).days or (0 if fits else None)))
    return found


def test_equals_serving_refunds_one_by_one(spark):
    rng = random.Random(3)
    start = dt.datetime(2015, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(90_000)), rng.choice((1, 1, 1, 2)), rng.choice((7, 7, 8)),
             D(rng.choice((-1, 1, 1)) * rng.randrange(1, 60)) if i % 40 else D(0)) for i in range(900)]
    rows += rows[:50] + [(2000 + i, start, 3, 7, D(a)) for i, a in enumerate((5, 9, -5, -5, -5))]
    feed = spark.createDataFrame(rows, "transaction_id long, transaction_ts timestamp_ntz, card_id long, merchant_id long, amount decimal(12,2)")
    for block_rows in (100_000, 20):
        found = [tuple(r) for r in match_refunds(feed, block_rows).collect()]
        assert len(found) == len(set(found)) and set(found) == one_by_one(rows)


def test_payments_out_of_reach_are_left_out():
    moves = [(i, i, cents) for i, cents in enumerate((50, 30, 40, 20, 10, -5))]
    assert served(moves) == ([(5, 4)], [])
    assert served(moves, 1) == ([(5, 4)], [3, 2, 0])
    assert served(moves, 2) == ([(5, 4)], [3, 2, 1, 0])


def test_whole_feeds(spark, data_root):
    for tables in ("sf0.001", "odd"):
        rows = [tuple(r) for r in StarModel(spark, os.path.join(data_root, tables)).transactions
                .select("transaction_id", "transaction_ts", "card_id", "merchant_id", "amount").collect()]
        pairs = {r[2:4] for r in rows if r[4] < 0}
        groups = {}
        for r in rows:
            if r[2:4] in pairs:
                groups.setdefault(r[2:4], []).append(r)
        want = set().union(*map(one_by_one, groups.values()))
        found = [tuple(r) for r in match_refunds(StarModel(spark, os.path.join(data_root, tables)).transactions).collect()]
        assert len(found) == len(want) and set(found) == want and any(r[4] for r in found)
