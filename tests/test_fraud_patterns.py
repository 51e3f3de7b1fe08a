import os
from collections import defaultdict

from cardlens.operators.fact import fact_transactions
from cardlens.operators.fraud_patterns import _visits, merchants_behind_stolen_cards
from cardlens.plans.model import StarModel


def test_planted_merchant_ranks_first(spark):
    # Made up: cards 0 to 29 were used at merchant 66 before their fraud; everyone uses merchant 1.
    rows = []
    for card in range(300):
        rows += [(card, 1, 1, False), (card, 100 + card % 50, 2, None)]
        if card < 30:
            rows += [(card, 66, 3, None), (card, 500 + card, 5, True), (card, 900, 6, None)]
    fact = (spark.createDataFrame(rows + rows[:20], "card_id long, merchant_id long, day int, is_fraud boolean")
            .selectExpr("*", "timestamp_ntz'2019-01-01' + make_dt_interval(day) AS transaction_ts"))
    found = {r.merchant_id: r for r in merchants_behind_stolen_cards(fact).collect()}
    assert max(found.values(), key=lambda r: r.suspicion).merchant_id == 66
    assert found[66].blame > 29 and found[1].blame < 1 and (found[1].cards, found[1].stolen_cards) == (300, 30)
    assert 900 not in found and 500 not in found and found[140].blame == 0 == found[140].suspicion
    assert abs(sum(r.blame for r in found.values()) - 30) < 1e-9


def test_equals_splitting_blame_card_by_card(spark, data_root):
    fact = StarModel(spark, os.path.join(data_root, "odd")).fact
    rows = [tuple(r) for r in fact.select("card_id", "merchant_id", "transaction_ts", "is_fraud").collect()]
    fraud, visits = {}, defaultdict(set)
    for card, _, at, is_fraud in rows:
        if is_fraud:
            fraud[card] = min(at, fraud.get(card, at))
    for card, merchant, at, _ in rows:
        if card not in fraud or at < fraud[card]:
            visits[card].add(merchant)
    cards = defaultdict(int)
    for own in visits.values():
        for m in own:
            cards[m] += 1
    suspicion = dict.fromkeys(cards, 1.0)
    for _ in range(30):
        blame = dict.fromkeys(cards, 0.0)
        for card in fraud.keys() & visits.keys():
            whole = sum(suspicion[m] for m in visits[card])
            for m in visits[card]:
                blame[m] += suspicion[m] / whole
        suspicion = {m: b / (cards[m] + 10) for m, b in blame.items()}
    found = merchants_behind_stolen_cards(fact).collect()
    assert {r.merchant_id: r.cards for r in found} == dict(cards) and len(found) == len(cards)
    assert all(abs(r.blame - blame[r.merchant_id]) < 1e-9 and abs(r.suspicion - suspicion[r.merchant_id]) < 1e-9 for r in found)


def test_only_fraud_rows_are_joined_to_labels(spark, data_root):
    m = StarModel(spark, os.path.join(data_root, "odd"))
    plan = _visits(fact_transactions(m.transactions, m.labels))._jdf.queryExecution().optimizedPlan().toString()
    # The one outer join left is that of all visits with the first fraud of each card.
    assert plan.count("Join LeftOuter") == 1 and plan.count("Join Inner") == 1
