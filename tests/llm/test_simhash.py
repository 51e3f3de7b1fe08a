import random
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from cardlens.llm.simhash import TRIPLES, bucket_links, near_duplicates


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints, max_bits):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for (i, a), (j, b) in combinations(zip(ids, prints), 2):
        if (a ^ b).bit_count() <= max_bits:
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: find(i) for i in ids}


def test_any_four_positions_hold_an_indexed_triple():
    assert all(any(set(t) <= set(four) for t in TRIPLES) for four in combinations(range(8), 4))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "\n", "One", "one two Three", "ÉA b c d", "éa b c d"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((3, 60, 400)))]
        for _ in range(8):
            words[rng.randrange(len(words))] = rng.choice(("new", "NEW", "old"))
            texts.append(" ".join(words))
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    for max_bits in (0, 4):
        got = {r.doc_id: r for r in near_duplicates(docs, max_bits=max_bits).collect()}
        assert [got[i].fingerprint % 2**64 for i in ids] == prints
        assert {i: r.component_id for i, r in got.items()} == smallest_reachable(ids, prints, max_bits)


def test_long_chain_in_one_list_stays_connected():
    chain, at = [0], 0
    for bit in range(40):
        at |= 1 << bit
        chain.append(at)
    links = bucket_links(np.array(chain[::3] + chain[:1]), 4)
    assert len(links) == len(chain[::3]) - 1


def test_no_rows_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "z")],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
