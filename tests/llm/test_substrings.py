import random
from collections import Counter

import numpy as np

from cardlens.llm import substrings
from cardlens.llm.substrings import level_lengths, remove_repeated_passages, smallest_parts


def brute_force(texts, window):
    """Words kept of each text, from all windows of all texts at once."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        kept.append(b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return kept


def test_equals_brute_force(spark):
    rng = random.Random(5)
    passage = [rng.choice("abcdefgh") for _ in range(60)]
    texts = [None, "", " \t\n", "a", "  one word", "x " * 90, "ab " * 35, "ab " * 34]
    for n in range(60):
        own = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(80))]
        start, end = sorted(rng.sample(range(61), 2))
        texts.append("  ".join(own[:n] + passage[start:end] + own[n:]))
    texts += texts[20:24] * 3
    for window in (1, 2, 7, 35):
        docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, start string")
        got = {r.doc_id: r for r in remove_repeated_passages(docs, window=window).collect()}
        assert [got[i].kept for i in range(len(texts))] == brute_force(texts, window)
        for r in got.values():
            assert r.n_removed == sum(s.end - s.start for s in r.spans)
            assert r.n_words - r.n_removed == len(r.kept.encode().split())


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "alone"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, remove_repeated_passages(docs).select("n_words", "n_removed", "kept").collect()))
    assert got == [(0, 0, ""), (1, 0, "alone"), (50, 50, ""), (50, 50, "")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_levels_double_and_end_without_candidates(spark, monkeypatch):
    assert level_lengths(35, 9) == [9, 18, 35]
    assert level_lengths(64, 9) == [8, 16, 32, 64]
    assert level_lengths(7, 9) == [7]
    levels = []

    def counted(rows):
        levels.append(stored(rows))
        return levels[-1]

    stored = substrings.stored
    monkeypatch.setattr(substrings, "stored", counted)

    def removed(*texts):
        levels.clear()
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [r.n_removed for r in remove_repeated_passages(docs, window=64).orderBy("doc_id").collect()]

    def numbers(start, n):
        return " ".join(map(str, range(start, start + n)))

    assert removed(numbers(0, 100), numbers(100, 100)) == [0, 0] and len(levels) == 1
    # 20 shared words: too few for a repetition of 32 words, which ends the search.
    assert removed(f"{numbers(0, 20)} {numbers(100, 80)}", f"{numbers(0, 20)} {numbers(300, 80)}") == [0, 0]
    assert len(levels) <= 3
    assert removed(numbers(0, 100), numbers(30, 100)) == [70, 70] and len(levels) == 3


def test_smallest_parts_equal_a_plain_search():
    parts = np.random.default_rng(1).integers(0, 9, 200).astype(np.uint64)
    for inside in (1, 2, 3, 18, 27, 200, 201):
        plain = [i + int(np.argmin(parts[i:i + inside])) for i in range(len(parts) - inside + 1)]
        assert smallest_parts(parts, inside).tolist() == plain
