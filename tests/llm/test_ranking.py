import random
import re
from collections import Counter

from cardlens.llm.ranking import length_norm, rank_documents, term_weight

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k):
    counted = [(i, Counter(w.translate(LOWER) for w in TERMS.findall(t or ""))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    holding = Counter(w for _, c in counted for w in c)
    total = sum(sum(c.values()) for _, c in counted)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            norm = length_norm(sum(c.values()), len(counted), total)
            score = sum(term_weight(len(counted), holding[w]) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * norm))
                        for w in (w.translate(LOWER) for w in TERMS.findall(text or "")) if c[w])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"Wort{i}" for i in range(30)] + ["É", "x_y", "naïve", "a-b"]
    docs = [(i, " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(1, 60)))) for i in range(150)]
    docs += [(7, docs[7][1]), (900, docs[3][1]), (None, docs[4][1]), (901, None), (902, ""), (903, "?!"), (904, "wort1 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)] + [(12, None), (13, ""), (14, "unknown"), (12, "wort1 WORT1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS slice", "3 AS item_id")
    asked = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"owners": 1}, {"owners": 5, "bundle_items": 4, "block_chars": 300}):
        found = sorted(tuple(r) for r in rank_documents(table, asked, k=6, **options).collect())
        assert found == plain_ranking(docs, items, 6)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
