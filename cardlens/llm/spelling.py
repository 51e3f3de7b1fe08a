"""Spelling variants: words one edit apart, and the more frequent word each stands for.

Near words are what the composition of three machines accepts: the minimised
acceptor of the vocabulary, a transducer of exactly one edit, and the acceptor
again. The composition is spread over the cluster by initial state. Two words one
edit apart agree before and after the edit, so the words that share both ends
start together behind the first end, and only the stretch between is composed.
Stretches that too many words share are halved until few enough do; at a stretch
of one letter, the alphabet bounds their number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import Stored, stored
from cardlens.llm.words import utf8

#: Distinct words that a task counts before it hands them on.
WORDS_AT_A_TIME = 200_000


def word_counts(docs: DataFrame, text_col: str = "text",
                least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of at least ``least_letters`` letters that occur ``least_count`` times or more: ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, held = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}"), Counter()

        def handed() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})
        for batch in batches:
            for text in utf8(batch.column("text")):
                held.update(word.findall((text or b"").lower().decode()))
                if len(held) > WORDS_AT_A_TIME:
                    yield handed()
                    held.clear()
        yield handed()
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class Acceptor:
    """The smallest automaton without cycles that accepts the given words.

    ``words`` are distinct and sorted. A state is a number; ``steps`` holds its
    letters with the next state and the number of words that sort before those
    behind the letter, so a path through the automaton tells the word's place.
    """

    def __init__(self, words: list[str]):
        self.steps: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._sizes: list[int] = []
        open_steps: list[dict[str, int]] = [{}]
        open_final = [False]
        last = ""
        for word in [*words, None]:
            shared = 0
            if word is not None:
                while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                    shared += 1
            while len(open_steps) > shared + 1:
                state = self._state(open_steps.pop(), open_final.pop())
                open_steps[-1][last[len(open_steps) - 1]] = state
            if word is not None:
                for _ in word[shared:]:
                    open_steps.append({})
                    open_final.append(False)
                open_final[-1] = True
                last = word
        self.start = self._state(open_steps[0], open_final[0])

    def _state(self, steps: dict[str, int], final: bool) -> int:
        key = (final, *steps.items())
        if key not in self._known:
            self._known[key] = len(self.steps)
            before, counted = int(final), {}
            for letter, state in steps.items():
                counted[letter] = (state, before)
                before += self._sizes[state]
            self.steps.append(counted)
            self.final.append(final)
            self._sizes.append(before)
        return self._known[key]

    def one_edit_apart(self, within: int) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words that one edit at letter 0 to ``within`` - 1 turns into each other.

        A pair is met once: its edit is taken to be as late as possible. The
        second word of a pair of different lengths is the longer.
        """
        steps, final = self.steps, self.final
        ahead = [(self.start, 0, 0)]  # no edit yet: state, place, letters read
        while ahead:
            state, place, read = ahead.pop()
            if read >= within:
                continue
            out = list(steps[state].items())
            after: list[tuple[int, int, int, int]] = []  # behind the edit: both states and places
            for i, (letter, (there, more)) in enumerate(out):
                ahead.append((there, place + more, read + 1))
                after += [(there, place + more, other, place + rest) for _, (other, rest) in out[i + 1:]]
                # The longer word has one letter more here; its next letter differs, or the edit could come later.
                if final[state] and final[there]:
                    yield place, place + more
                after += [(a, place + skip, b, place + more + rest) for nxt, (a, skip) in out
                          if nxt != letter and (found := steps[there].get(nxt)) for b, rest in (found,)]
            while after:
                a, i, b, j = after.pop()
                if final[a] and final[b]:
                    yield i, j
                few, many = steps[a], steps[b]
                if len(few) <= len(many):
                    after += [(x, i + p, many[c][0], j + many[c][1]) for c, (x, p) in few.items() if c in many]
                else:
                    after += [(few[c][0], i + few[c][1], y, j + q) for c, (y, q) in many.items() if c in few]


def near_in_group(words: list[str], counts: list[int], shorter: int, start: int, stop: int) -> list[dict]:
    """For each word with near words in its group: their number and the most frequent one.

    The words have ``shorter`` letters or one more, agree in the first ``start``
    letters and in those behind ``stop``; the edit lies between. Pairs of two
    longer words belong to another group.
    """
    tail = max(shorter - stop, 0)
    order = sorted(range(len(words)), key=lambda i: words[i][start:len(words[i]) - tail])
    # A stretch and the two lengths tell words apart, as both ends are shared.
    machine = Acceptor([words[i][start:len(words[i]) - tail] for i in order])
    near: dict[int, list] = {}
    for a, b in machine.one_edit_apart(stop - start):
        a, b = order[a], order[b]
        if len(words[a]) > shorter and len(words[b]) > shorter:
            continue
        for own, other in ((a, b), (b, a)):
            best = (-counts[other], words[other])
            seen = near.setdefault(own, [0, best])
            seen[0] += 1
            seen[1] = min(seen[1], best)
    return [{"word": words[i], "n_near": k, "form": form, "form_n": -n} for i, (k, (n, form)) in near.items()]


def near_words(words: DataFrame, group_words: int = 20_000) -> DataFrame:
    """Words of ``words`` (``word``, ``n``) that differ by one edit from others.

    Returns for each such word ``n_near``, how many there are, ``form``, the most
    frequent of them (the smallest by code point among equals), and ``form_n``.
    Words are composed in groups of up to ``group_words``; a group that differs
    in one letter only isn't split further.
    """
    @F.arrow_udf("array<struct<word:string,n_near:long,form:string,form_n:long>>")
    def composed(groups: pa.Array, shorter: pa.Array, start: pa.Array, stop: pa.Array) -> pa.Array:
        found = [near_in_group(g.values.field("word").to_pylist(), g.values.field("n").to_pylist(), *bounds)
                 for g, *bounds in zip(groups, shorter.to_pylist(), start.to_pylist(), stop.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("word", pa.string()), ("n_near", pa.int64()),
                                                   ("form", pa.string()), ("form_n", pa.int64())])))

    length = F.length("word")
    # A word meets others of its length and one more, then others of its length and one less.
    spread = (words.withColumn("shorter", F.explode(F.array(length, length - 1)))
              .withColumn("bounds", F.explode(F.expr("array(struct(0 AS start, (shorter + 1) div 2 AS stop), struct((shorter + 1) div 2 AS start, shorter + 1 AS stop))")))
              .select("word", "n", "shorter", "bounds.*"))
    keys = ["shorter", "start", "stop", "head", "tail"]
    found = []
    while True:
        keyed = spread.withColumn("head", F.expr("left(word, start)")).withColumn("tail", F.expr("right(word, greatest(shorter - stop, 0))"))
        sizes = stored(keyed.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1"))
        fits = (F.col("size") <= group_words) | (F.col("stop") - F.col("start") <= 1)
        small = keyed.join(sizes.where(fits), keys, "left_semi")
        groups = small.groupBy(*keys).agg(F.collect_list(F.struct("word", "n")).alias("words"))
        found.append(groups.select(F.explode(composed("words", "shorter", "start", "stop")).alias("near")).select("near.*"))
        large = sizes.where(~fits)
        if large.isEmpty():
            break
        halves = F.expr("array(struct(start, (start + stop) div 2 AS stop), struct((start + stop) div 2 AS start, stop))")
        spread = stored(keyed.join(large, keys, "left_semi").withColumn("bounds", F.explode(halves))
                        .select("word", "n", "shorter", "bounds.*"))
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    return (reduce(DataFrame.union, found).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.*"))


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where the forms lead from ``word``, or the word itself.

    Every pass doubles the distance looked ahead. Forms are at least twice as
    frequent as their words, so a handful of passes reaches all ends.
    """
    links = Stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = links.rows.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = Stored(links.rows.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links.drop()
        links = further
        if links.rows.where("moved").isEmpty():
            return (words.join(links.rows.select("word", "root"), "word", "left")
                    .withColumn("root", F.coalesce("root", "word")))


def group_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3,
                   ratio: int = 2) -> DataFrame:
    """Group the spellings of each word of a corpus.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case. Two are near if one letter inserted, deleted or replaced turns
    one into the other. A word's ``form`` is its most frequent near word, if that
    is at least ``ratio`` times as frequent; ``root`` follows the forms to the last.

    Returns a row per word: ``word``, ``form`` (or null), ``root``, ``n``,
    ``n_near`` and ``form_n``. Null and empty texts have no words; rows that
    repeat a text count again.
    """
    words = stored(word_counts(docs, text_col, least_letters, least_count))
    formed = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    joined = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(formed, F.col("form")).alias("form"), F.when(formed, F.col("form_n")).alias("form_n")))
    return with_roots(joined).select("word", "form", "root", "n", "n_near", "form_n")
