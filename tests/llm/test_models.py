import random

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm.language import identify_languages, learn_profiles
from cardlens.llm.neighbours import nearest_neighbours
from cardlens.llm.toxicity import SeverityModel, learn_severity, score_severity, telling_features

SYLLABLES = {"xx": ["tra", "lo", "mi", "sen"], "yy": ["ök", "ard", "ün", "lar"], "zz": ["да", "не", "про", "ст"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, invented(rng, lang := rng.choice("xyz") * 2, rng.choice((5, 30, 200))), lang, 1) for i in range(300)]
    odd = [(900, None, "xx", 1), (901, "", None, 1), (902, " 12 !? ", "yy", 1), (903, rows[0][1], None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    found = identify_languages(docs, learn_profiles(docs.where("doc_id % 2 = 0"))).collect()
    got = {r.doc_id: r for r in found}
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 304
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows if i % 2]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert {r.lang_pred for r in identify_languages(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_severity_orders_held_out_texts(spark):
    # "grumble" and "blotto" are made up and stand for abusive words.
    rng = random.Random(7)
    rows, labels, count = [], [], {}
    for i in range(900):
        count[i] = rng.choice((0, 0, 0, 1, 2, 5, 9))
        harsh = [rng.choice(("grumble", "blotto")) + rng.choice(("", "s", "ing", "er", "ed")) for _ in range(count[i])]
        words = invented(rng, "xx", 40).split() + harsh
        rng.shuffle(words)
        rows.append((i, " ".join(words), 0))
        if i < 600:
            labels.append((i, int(count[i] > 0)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    known = spark.createDataFrame(labels + [(7, None), (5000, 1)], "doc_id long, toxic int")
    model = learn_severity(docs, known)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r for r in score_severity(docs, model).collect()}
    held_out = range(600, 900)
    assert np.mean([got[i].toxic == (count[i] > 0) for i in held_out]) > 0.97
    mean = [np.mean([got[i].severity for i in held_out if count[i] in own]) for own in ((0,), (1, 2), (5,), (9,))]
    assert mean == sorted(mean) and not got[900].toxic and not got[901].toxic
    assert not any(r.toxic for r in score_severity(docs, learn_severity(docs, known.limit(0))).collect())


def test_rare_words_tell_unless_they_come_from_copies():
    # The words are made up; "blotto" stands for an abusive word of a language with few toxic texts.
    documents = [{f"w{i}"} | ({"blotto"} if i < 16 else {"grumble"} if i < 400 else set()) for i in range(1000)]
    copies = [{"grumble", "copied"}] * 50
    found = telling_features(documents + copies, np.array([i < 400 for i in range(1000)] + [True] * 50))
    assert found["blotto"] > 3 and found["grumble"] > 3 and "copied" not in found


def test_severity_model_without_toxic_documents():
    model = SeverityModel.fit([{"a"}, {"b"}], np.zeros(2, np.int64))
    assert len(model.thresholds) == 1 and not model.weights


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(400, 6)) * rng.uniform(0.5, 3, size=(400, 1))
    points[50:150] = points[50]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6),
           (904, [float("inf")] * 6), (905, [9.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")

    def search(share, rows=vectors):
        found = {}
        for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0, visited_share=share).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        return found
    every, most = search(1.0), search(0.7)
    shared = 0
    for q in range(0, 400, 20):
        scores = (points * points[q]).sum(axis=1)
        best = [i for i in sorted(range(400), key=lambda i: (-scores[i], i)) if i != q][:20]
        assert [i for i, _ in every[q]] == best
        assert np.allclose([s for _, s in every[q]], scores[best], rtol=1e-12)
        shared += len({i for i, _ in most[q]} & set(best)) / 20
    assert set(every) == set(range(0, 400, 20)) and shared / 20 >= 0.9
    assert search(0.7, vectors.limit(0)) == {}
    assert {q: len(x) for q, x in search(0.7, vectors.where("vec_id IN (0, 1, 20)")).items()} == {0: 2, 20: 2}


def test_neighbours_with_many_equal_scores_and_of_each_length(spark):
    # Vectors 1 to 60 differ, but have the same product with vector 0; 100 to 103 have another length.
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [2.0, float(i), -1.0]) for i in range(1, 61)]
    rows += [(100, [1.0]), (101, [3.0]), (102, [-2.0]), (103, [3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id").isin(0, 100), visited_share=1.0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == list(range(1, 21))
    assert [(r.vec_id, r.score) for r in found if r.query_id == 100] == [(101, 3.0), (103, 3.0), (102, -2.0)]
