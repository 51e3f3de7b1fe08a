import math
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from cardlens.operators.merchant_groups import level_stretches, merchant_group_shifts, merchant_group_uptake
from cardlens.plans.model import StarModel


def best_of_all_cuts(shares):
    n = len(shares)
    price = 4 * sum((b - a) ** 2 for a, b in zip(shares, shares[1:])) / (n - 1) / 2 * math.log(n)

    def cost(cuts):
        edges = [0, *cuts, n]
        parts = [shares[a:b] for a, b in zip(edges, edges[1:])]
        return sum(sum((s - sum(p) / len(p)) ** 2 for s in p) for p in parts) + price * len(cuts)
    every = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
    return min(every, key=lambda cuts: (round(cost(cuts), 12), len(cuts), cuts))


def test_stretches_equal_trying_all_cuts():
    rng = random.Random(1)
    for _ in range(60):
        levels = [rng.choice((0.1, 0.3, 0.6)) for _ in range(3)]
        shares = [levels[i * 3 // 11] + rng.choice((0, rng.gauss(0, 0.02))) for i in range(11)]
        assert [a for a, _ in level_stretches(shares)][1:] == list(best_of_all_cuts(shares))
    assert level_stretches([0.1] * 118) == [(0, 117)] and level_stretches([0.3]) == [(0, 0)]


def test_planted_shift_is_dated(spark):
    # Made up: dining rises from a tenth to half of the spending in July 2013.
    rows = [(i * 10 + g, f"{2013 + i // 12}-{i % 12 + 1:02d}-15 12:00:00", g, a)
            for i in range(24) for g, a in ((1, 50 if i >= 6 else 10), (2, 50 if i >= 6 else 90))]
    feed = spark.createDataFrame(rows + rows[:7], "transaction_id long, at string, mcc_code long, amount int").selectExpr(
        "transaction_id", "CAST(at AS timestamp_ntz) AS transaction_ts", "mcc_code", "CAST(amount AS decimal(12,2)) AS amount")
    mcc = spark.createDataFrame([(1, "Dining"), (2, "Other"), (3, "Unused")], "mcc_code long, mcc_group string")
    found = sorted(tuple(r) for r in merchant_group_shifts(feed, mcc).collect())
    assert [r[:4] for r in found] == [("Dining", "2013-01", "2013-06", 6), ("Dining", "2013-07", "2014-12", 18),
                                      ("Other", "2013-01", "2013-06", 6), ("Other", "2013-07", "2014-12", 18)]
    assert [round(r[4], 9) for r in found] == [0.1, 0.5, 0.9, 0.5]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_uptake_equals_counting_every_sequence(spark, data_root, tables):
    model = StarModel(spark, os.path.join(data_root, tables))
    groups = {r.mcc_code: r.mcc_group for r in model.dim_mcc.collect()}
    orders = {}
    for client, code, _, _ in sorted(model.transactions.where("client_id IS NOT NULL").select(
            "client_id", "mcc_code", "transaction_ts", "transaction_id").collect(), key=lambda r: r[2:]):
        own = orders.setdefault(client, [])
        if code in groups and groups[code] not in own:
            own.append(groups[code])
    orders = [o for o in orders.values() if o]
    counts = Counter(s for o in orders for k in range(1, len(o) + 1) for s in combinations(o, k))
    want = {(" > ".join(s), len(s), n, n / len(orders), n / counts[s[:-1]] if s[:-1] else None)
            for s, n in counts.items() if n / len(orders) >= 0.1}
    found = [tuple(r) for r in merchant_group_uptake(model.transactions, model.dim_mcc).collect()]
    assert set(found) == want and len(found) == len(want)
