import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cardlens.operators.city_names import merchant_city_names, plain


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def comparing_all_pairs(rows):
    """``rows``: id, state, city, zip."""
    counts, zips = Counter(), defaultdict(set)
    for _, state, city, code in {r[0]: r for r in rows if r[2] is not None}.values():
        counts[state, city] += 1
        if code is not None and code == code:
            zips[state, city].add(code)
    root = {name: name for name in counts}

    def find(name):
        while root[name] != name:
            name = root[name]
        return name
    by_state = defaultdict(list)
    for name in counts:
        by_state[name[0]].append((name, plain(name[1])))
    for own in by_state.values():
        for (a, x), (b, y) in combinations(own, 2):
            if x == y or (zips[a] & zips[b] and one_edit(x, y)):
                root[find(a)] = find(b)
    clusters = defaultdict(list)
    for name, n in counts.items():
        clusters[find(name)].append((-n, name[1]))
    return {(*name, n, " ".join(min(clusters[find(name)])[1].split())) for name, n in counts.items()}


def test_made_up_spellings(spark):
    rows = [(1, "A", "São  Paulo", 1.0), (2, "A", "sao paulo", None), (3, "A", "SAO PAULO ", 2.0), (4, "A", "Sao Paulo", 2.0), (4, "A", "Sao Paulo", 2.0),
            (5, "A", "Sao Paolo", 2.0), (6, "A", "Sao Paol", 2.0), (7, "A", "Sao Paolo", 2.0), (8, "B", "Sao Paolo", 2.0), (9, "A", "Sao Paul", 9.0),
            (10, None, "Rome", float("nan")), (11, None, "Rom", float("nan")), (12, None, None, 1.0), (13, "A", " ", 2.0), (14, "A", "x" * 300, 2.0), (15, "A", "x" * 301, 2.0)]
    found = [tuple(r) for r in merchant_city_names(spark.createDataFrame(rows, "id long, merchant_state string, merchant_city string, zip double")).collect()]
    assert set(found) == comparing_all_pairs(rows) and len(found) == len(set(found))
    names = {(s, c): n for s, c, _, n in found}
    assert names["A", "São  Paulo"] == names["A", "Sao Paol"] == "Sao Paolo" and names["A", "Sao Paul"] == "Sao Paul"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_feeds(spark, data_root, tables):
    feed = spark.read.parquet(os.path.join(data_root, tables, "card_transactions.parquet"))
    want = comparing_all_pairs([tuple(r) for r in feed.select("id", "merchant_state", "merchant_city", "zip").collect()])
    found = [tuple(r) for r in merchant_city_names(feed).collect()]
    assert set(found) == want and len(found) == len(want)
