import random
from collections import defaultdict

from cardlens.llm.spelling import Acceptor, group_variants, near_words


def one_apart(words):
    """Near words of each word, by leaving out each letter in turn."""
    holes, near = defaultdict(set), {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            holes[w[:i], w[i + 1:]].add(w)
    for (head, tail), group in holes.items():
        group = group | ({head + tail} & near.keys())
        for w in group:
            near[w] |= {x for x in group if x != w}
    return near


def made_up_words(rng, letters, lengths, count):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(count)})


def test_composition_meets_each_near_pair_once():
    rng = random.Random(1)
    for _ in range(100):
        words = made_up_words(rng, "abc", range(6), 40)
        found = [tuple(sorted((words[i], words[j]))) for i, j in Acceptor(words).one_edit_apart(99)]
        assert len(found) == len(set(found))
        assert set(found) == {tuple(sorted((a, b))) for a, others in one_apart(words).items() for b in others}


def test_acceptor_is_minimal():
    machine = Acceptor(["bats", "cats", "rats"])
    assert len(machine.steps) == 5  # one path of states behind all three first letters


def test_near_words_also_where_groups_are_split(spark):
    rng = random.Random(2)
    words = made_up_words(rng, "aé", (5, 6, 7), 120) + ["a" * 400, "a" * 401, "zzzzz"]
    n = {w: rng.randrange(3, 9) for w in words}
    rows = spark.createDataFrame(list(n.items()), "word string, n long")
    want = {(w, len(x), form := min(x, key=lambda v: (-n[v], v)), n[form]) for w, x in one_apart(words).items() if x}
    for group_words in (20_000, 7):
        found = [tuple(r) for r in near_words(rows, group_words).collect()]
        assert len(found) == len(set(found)) and set(found) == want


def test_forms_lead_to_roots(spark):
    texts = ["Colour " * 40 + "color " * 10 + "colar " * 4, "COLAR", None, "", "123 ... ab", "Straße straße STRASSE STRAßE"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumnRenamed("text", "body")
    found = {r.word: tuple(r)[1:] for r in group_variants(docs, "body").collect()}
    assert found == {"colour": (None, "colour", 40, 1, None), "color": ("colour", "colour", 10, 2, 40),
                     "colar": ("color", "colour", 5, 1, 10), "straße": (None, "straße", 3, 0, None)}
    assert group_variants(docs.limit(0), "body").collect() == []
