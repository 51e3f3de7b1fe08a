import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cardlens.llm.mixing import apportion, mix_sources
from cardlens.llm.sharding import SLOTS, fill_table, place_on_shards


def highest_quotients(votes, seats):
    won = Counter()
    for _ in range(seats):
        won[max(votes, key=lambda p: (Fraction(votes[p], 2 * won[p] + 1), -p))] += 1
    return won


def test_apportionment_equals_seat_by_seat(spark):
    rng = random.Random(1)
    cases = {g: ({p: rng.choice((0, 1, 3, 50, 2000)) + 1 for p in range(rng.randrange(1, 9))}, rng.choice((0, 1, 7, 100))) for g in range(30)}
    rows = [(g, p, v, seats) for g, (votes, seats) in cases.items() for p, v in votes.items()]
    got = apportion(spark.createDataFrame(rows, "g int, p int, v long, seats long"), ["g"], "p", "v", "seats").collect()
    for r in got:
        assert r.won == highest_quotients(*cases[r.g])[r.p]
    assert len(got) == len(rows)


def expected_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_to = {}, 1.5 * sum(sizes.values()), set(order)
    while open_to:
        level = left / sum(weight[s] for s in open_to)
        full = {s for s in open_to if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_to}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_to -= full
    return target


@pytest.mark.parametrize("shard_words", [200_000, 900])
def test_mix_meets_targets(spark, shard_words):
    rng = random.Random(2)
    rows = [(i, " x y\n" * rng.choice((0, 3, 40, 300)), rng.choice(["a"] * 8 + ["b", "Z", "é", None]), 0) for i in range(400)]
    rows += [(1000, None, "only null", 0), (1001, "one", "small", 0), (5, rows[5][1], rows[5][2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    got = mix_sources(docs, shard_words=shard_words).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7), shard_words=shard_words).collect()))
    sizes, taken = defaultdict(int), Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 16
    assert mix_sources(docs.limit(0)).count() == 0


def test_lookup_table_is_even_and_stable():
    table = fill_table(50)
    assert len(table) == SLOTS and max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = fill_table(49)
    assert sum(a != b for a, b in zip(table, fewer) if a != 49) < 0.1 * SLOTS
    with pytest.raises(ValueError):
        fill_table(0)


def test_placement(spark):
    docs = spark.createDataFrame([(i, i) for i in [*range(5000), 7, 7, None]], "doc_id long, shard long")
    got = place_on_shards(docs, shards=10).collect()
    shards = {r.doc_id: r.shard for r in got}
    assert len(got) == 5003 and len({r.shard for r in got if r.doc_id == 7}) == 1
    assert all(400 < n < 600 for n in Counter(shards.values()).values())
    assert {r.doc_id: r.shard for r in place_on_shards(docs, shards=10).collect()} == shards
    assert place_on_shards(docs.limit(0)).count() == 0
