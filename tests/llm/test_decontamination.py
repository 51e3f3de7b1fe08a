import random

from cardlens.llm.decontamination import find_passages, normalised, without_passages


def fewest_edits(passage, text):
    """Edit distance of a passage to the closest part of a text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        now = [i]
        for j, d in enumerate(text):
            now.append(min(row[j] + (c != d), row[j + 1] + 1, now[j] + 1))
        row = now
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice(([], ["q"], [chars[at], "z"]))
    return "".join(chars)


def test_equals_aligning_every_pair(spark):
    rng = random.Random(4)
    words = ["alpha", "be", "gamma", "den", "epsilon", "zeta", "the", "of", "élan", "x"]
    passages = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 8, 20, 45, 60)] + [None, "", "short"]
    texts = [None, "", "of", " ".join(rng.choice(words) for _ in range(400))]
    for passage in passages[:5]:
        for edits in (0, 1, len(passage) // 12, len(passage) // 10, len(passage) // 8, len(passage) // 4):
            lead, rest = (" ".join(rng.choice(words) for _ in range(rng.choice((0, 30)))) for _ in range(2))
            texts.append(f"{lead}\n{edited(rng, passage, edits).upper()}!! {rest}")
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        for j, passage in enumerate(map(normalised, passages)):
            if len(passage) >= 8 and (n := fewest_edits(passage, normalised(text))) <= len(passage) // 10:
                expected[i, j] = n
    got = {(r.doc_id, r.item_id): r.edits for r in find_passages(docs, benchmark).collect()}
    assert got == expected and len(got) > 15
    clean = without_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in expected}


def test_without_rows(spark):
    docs = spark.createDataFrame([(1, "some text that is long enough")] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "text that is long")], "item_id long, text string")
    assert find_passages(docs, benchmark).count() == 2
    assert find_passages(docs.limit(0), benchmark).count() == 0
    assert without_passages(docs, benchmark.limit(0)).count() == 2


def test_short_passages_with_every_edit_allowed(spark):
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdefgh ij") for _ in range(n)).strip().replace("  ", "k") for n in range(9, 44)]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    texts = [f"z {edited(rng, p, len(p) // 10)} z" for p in passages for _ in range(4)]
    found = {(r.doc_id, r.item_id) for r in find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()}
    assert found == {(i, j) for i, t in enumerate(texts) for j, p in enumerate(map(normalised, passages))
                     if len(p) >= 8 and fewest_edits(p, normalised(t)) <= len(p) // 10}
