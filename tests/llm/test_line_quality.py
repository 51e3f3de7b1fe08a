import random
from itertools import product

import numpy as np

from cardlens.llm.line_quality import chain_messages, learn_quality, score_quality

# The texts below are made up for the tests.
WORDS = "the cat and a dog went home over green hills to see an old friend who sold small boats".split()


def made_up_text(rng, good):
    lines = [" ".join(rng.choices(WORDS, k=rng.randrange(5, 20))) + "." for _ in range(rng.randrange(2, 6))]
    if not good:
        lines += [rng.choice((" | ".join(rng.choices(WORDS, k=15)) + " |", "BUY NOW!!! " * 9, "home " * 30)) for _ in range(9)]
    return "\n".join(lines)


def test_messages_equal_summing_over_all_labellings():
    rng = np.random.default_rng(4)
    counts, links = np.array([1, 4, 2, 5]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=counts.sum())
    forward, backward = chain_messages(evidence, counts, links)
    start = 0
    for n in counts:
        own = evidence[start:start + n]
        sums = np.zeros((n, 2))
        for labels in product((0, 1), repeat=n):
            weight = np.exp(sum(e for e, y in zip(own, labels) if y) + sum(links[a, b] for a, b in zip(labels, labels[1:])))
            for i, y in enumerate(labels):
                sums[i, y] += weight
        assert np.allclose((forward + backward)[start:start + n], np.log(sums[:, 1] / sums[:, 0]))
        start += n


def test_tells_unseen_documents_apart(spark):
    rng = random.Random(8)
    kinds = [int(rng.random() < 0.7) for _ in range(400)]
    rows = [(i, made_up_text(rng, k)) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS good")
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i < 300], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    right = sum((found[i] >= 0.3) == bool(kinds[i]) for i in range(300, 400))
    assert right >= 97


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n \n"), (None, "a"), (4, "word " * 200_000), (4, "b\n" * 20_000)],
                                 "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, learn_quality(docs, none)).collect()} == {0.5}
    one_kind = spark.createDataFrame([(2, 1), (3, 1), (4, None), (None, 0), (9, 0)], "doc_id long, quality int")
    found = score_quality(docs, learn_quality(docs, one_kind)).collect()
    assert len(found) == 6 and all(0.5 <= r.score <= 1 for r in found)
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), one_kind)).collect() == []
