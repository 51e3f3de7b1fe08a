import random

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "so", "ti", "vu", "", "dan")]


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(WORDS) for _ in range(120)) for _ in range(40)]
    passage = " ".join(rng.choice(WORDS) for _ in range(30))
    rows = [(i, t, "xx", "a" if i % 2 else None, len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "xx", "a", 1), (101, f"{texts[4]} {passage}. {texts[5][:50]}", "xx", "a", 1), (102, "12 34", "xx", "a", 1),
             (103, None, None, None, None), (None, " ".join(rng.choice(WORDS) for _ in range(120)), "xx", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = set(range(40)) | {None, 100, 101, 102, 103}
    for number, ((_, stage), gone) in enumerate(zip(corpus_pipeline.STAGES, ({102, 103}, {100}, {101}))):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{number}"))
        kept -= gone
        assert {r.doc_id for r in docs.collect()} == kept and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert None in {r.doc_id for r in result} <= kept and len(result) > 40 and all(r.shard is not None for r in result)


def test_rows_that_share_an_id_are_told_apart(spark, tmp_path):
    rng = random.Random(10)
    texts = [" ".join(rng.choice(WORDS) for _ in range(120)) for _ in range(12)]
    docs = spark.createDataFrame([(7, t, "a") for t in [*texts, texts[0], texts[0]]], "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    # One source gives at most twice its words, so no row comes more than twice.
    mixed = corpus_pipeline.mixed_sources(spark, kept, str(tmp_path)).groupBy("text").count().collect()
    assert 12 <= sum(r["count"] for r in mixed) <= 24 and all(r["count"] <= 2 for r in mixed)


def test_without_any_language_named_texts_with_letters_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "да", None), (3, "12 !?", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_only_wanted_languages_stay(spark, tmp_path):
    rng = random.Random(11)
    texts = [(i, " ".join(rng.choice(WORDS) for _ in range(60)), "xx") for i in range(30)]
    texts += [(100 + i, " ".join(rng.choice(("ögü", "lardı", "yşem", "küz")) for _ in range(60)), "yy") for i in range(30)]
    # Unlabelled: one text of each language, one in letters that neither has, and short ones.
    texts += [(200, texts[0][1][40:], None), (201, texts[40][1][40:], None), (202, "誰も知らない言葉で書かれた文章がここに長く続いていく", None), (203, "誰", None), (204, "5 !", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")

    def kept():
        return {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, str(tmp_path)).collect()}
    assert {i for i, _, _ in texts} - kept() == {202, 204}
    spark.conf.set("spark.cardlens.languages", "yy, zz")
    try:
        assert {i for i in kept() if i != 203} == set(range(100, 130)) | {201}
    finally:
        spark.conf.unset("spark.cardlens.languages")


def test_any_column_passes_and_empty_tables_stay_empty(spark, tmp_path):
    rng = random.Random(12)
    own = {"slot": 1, "shard": 2, "_row": 3, "row": 4, "_copies": 5, "doc": 6, "copies": 7, "rank": 8, "size": 9, "col": 10}
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(90)), "xx", "ab"[i % 2], *own.values()) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *own])
    docs.write.parquet(str(tmp_path / "full/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "empty/documents.parquet"))
    for folder in ("full", "empty"):
        spark.createDataFrame([(1, "some passage that is nowhere else")], "item_id long, text string").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path / "full"))
    assert sorted(found.columns) == sorted(docs.columns) and found.count() >= 20
    kept = [c for c in own if c != "shard"]
    assert {tuple(r) for r in found.select(*kept).collect()} == {tuple(own[c] for c in kept)}
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).collect() == []
