"""Document quality from lines labelled good or bad by a conditional random field.

The chain has one node per line. A line's evidence comes from its own surface and
from that of the lines before and after it; two neighbouring lines tend to have
the same label. Forward and backward passes give the probability that each line
is good, and a document's share of good lines, weighted by length, is turned into
the probability that people call the document good.

Only documents are labelled. So learning starts with every line labelled like its
document; then lines of bad documents that look good to the model are relabelled,
and the model is fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.words import utf8

#: Measures of a line, see ``measured_lines``.
MEASURES = 9
#: Parts into which each measure of a line is cut; one more part stands for a missing neighbour.
PARTS = 12
#: Bytes of text measured together, unless one text is longer.
BYTES_AT_A_TIME = 1 << 22
PUNCTUATION, DIGIT, CAPITAL, SMALL = 1, 2, 3, 4


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = PUNCTUATION
    kinds[48:58], kinds[65:91], kinds[97:123] = DIGIT, CAPITAL, SMALL
    return kinds


KINDS = _byte_kinds()


def measured_lines(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines per text, and the length and the measures of each line.

    Lines of white space are left out, but a text has one line at least. The
    measures are length, shares of punctuation, of punctuation in a row, of digits
    and of capitals, length of words, shares of repeated words and of words equal to
    the one before, and how often the text repeats the line.
    """
    lines, counts, said = [], [], []
    for text in texts:
        own = [line for line in (text or b"").split(b"\n") if line and not line.isspace()] or [b""]
        times: dict[bytes, int] = {}
        for line in own:
            times[line] = times.get(line, 0) + 1
        counts.append(len(own))
        lines += own
        for line in own:
            words = line.split()
            n = max(len(words), 1)
            said.append((n, 1 - len(set(words)) / n, sum(map(eq, words, words[1:])) / n, 1 - 1 / times[line]))
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    kinds = KINDS[np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)]
    starts = np.cumsum(sizes + 1) - sizes - 1
    of_kind = [np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in (PUNCTUATION, DIGIT, CAPITAL, SMALL)]
    marks = kinds == PUNCTUATION
    runs = np.add.reduceat(np.append(marks[1:] & marks[:-1], False), starts, dtype=np.int64)
    words, repeated, doubled, again = np.array(said, np.float64).reshape(-1, 4).T
    letters = np.maximum(of_kind[2] + of_kind[3], 1)
    most = np.maximum(sizes, 1)
    return np.array(counts, np.int64), sizes, np.column_stack([
        np.log2(sizes + 1), of_kind[0] / most, runs / most, of_kind[1] / most, of_kind[2] / letters, sizes / words, repeated, doubled, again])


def _log_ratio(x: np.ndarray, stay: float, come: float, leave: float, keep: float) -> np.ndarray:
    """log((e^(x+stay) + e^come) / (e^(x+leave) + e^keep))."""
    return np.logaddexp(x + stay, come) - np.logaddexp(x + leave, keep)


def chain_messages(evidence: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of "good" at each line of many texts.

    ``links[i, j]`` is the weight of label j after label i, 1 being good. The
    sum of both messages is the log odds of the line given its whole text.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    forward, backward = evidence.copy(), np.zeros(len(evidence))
    longer = np.searchsorted(-counts, -np.arange(1, counts.max(initial=1)), side="left")  # texts with a line at each step
    for step, n in enumerate(longer, 1):
        at = first[:n] + step
        forward[at] += _log_ratio(forward[at - 1], links[1, 1], links[0, 1], links[1, 0], links[0, 0])
    for step in range(len(longer), 0, -1):
        at = first[:longer[step - 1]] + step
        backward[at - 1] = _log_ratio(evidence[at] + backward[at], links[1, 1], links[1, 0], links[0, 1], links[0, 0])
    return forward, backward


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass
class LineField:
    """The fitted chain, and the curve from a share of good lines to a document's score."""

    edges: np.ndarray    # bounds of the parts of each measure
    weights: np.ndarray  # of each part, for the line itself, the line before and the line after
    links: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)

    def parts(self, measures: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Places in ``weights`` that speak for each line."""
        own = np.column_stack([np.searchsorted(e, m, side="right") for e, m in zip(self.edges, measures.T)])
        starts = np.cumsum(counts) - counts
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[starts], after[starts + counts - 1] = PARTS, PARTS
        places = np.hstack([own, before, after])
        return places + np.arange(places.shape[1]) * (PARTS + 1)

    def good_lines(self, parts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability that each line is good."""
        forward, backward = chain_messages(self.weights[parts].sum(axis=1), counts, self.links)
        return _probability(forward + backward)

    def fit(self, parts: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int = 100, ridge: float = 1e-4) -> None:
        """Raise the likelihood of the line labels ``good``, by gradient steps with momentum."""
        inner = np.ones(len(parts), bool)
        inner[np.cumsum(counts) - 1] = False
        at = np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[at], good[at + 1]), 1)
        mean = [np.zeros_like(self.weights), np.zeros((2, 2))]
        spread = [np.zeros_like(self.weights), np.zeros((2, 2))]
        for step in range(1, steps + 1):
            evidence = self.weights[parts].sum(axis=1)
            forward, backward = chain_messages(evidence, counts, self.links)
            miss = good - _probability(forward + backward)
            later = evidence[at + 1] + backward[at + 1]
            pairs = np.stack([np.zeros(len(at)), later, forward[at], forward[at] + later]) + self.links.reshape(4, 1)
            pairs = np.exp(pairs - pairs.max(axis=0, initial=-np.inf))
            expected = (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
            slopes = (np.bincount(parts.ravel(), np.repeat(miss, parts.shape[1]), len(self.weights)) / len(parts) - ridge * self.weights,
                      (seen - expected) / len(parts) - ridge * self.links)
            for i, (value, slope) in enumerate(zip((self.weights, self.links), slopes)):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
                value += 0.2 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is good."""
        scores, held = [np.empty(0)], 0
        part: list[bytes | None] = []
        for i, text in enumerate(texts, 1):
            part.append(text)
            held += len(text or b"")
            if held > BYTES_AT_A_TIME or i == len(texts):
                counts, sizes, measures = measured_lines(part)
                share = good_share(self.good_lines(self.parts(measures, counts), counts), counts, sizes)
                scores.append(_probability(self.curve[0] * share + self.curve[1]))
                part, held = [], 0
        return np.concatenate(scores)


def good_share(good: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean probability of each text's lines, weighted by their length."""
    starts = np.cumsum(counts) - counts
    return np.add.reduceat(good * (sizes + 1), starts) / np.add.reduceat(sizes + 1, starts)


def _curve(share: np.ndarray, good: np.ndarray, ridge: float = 1e-4) -> tuple[float, float]:
    """Logistic regression of the document label on the share of good lines, both labels weighing the same."""
    x = np.column_stack([share, np.ones(len(share))])
    weight = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    found = np.zeros(2)
    for _ in range(30):
        p = _probability(x @ found)
        slope = x.T @ (weight * (good - p)) - ridge * found * (1, 0)
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([ridge, 1e-9])
        found = found + np.linalg.solve(bend, slope)
    return float(found[0]), float(found[1])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_documents: int = 4000, sample_lines: int = 200,
                  relabelled: int = 2) -> LineField:
    """Fit the chain to documents that ``labels`` calls good (1) or bad (0).

    Learns from about ``sample_documents`` of them, drawn by a hash of id and
    text, and from no document of over ``sample_lines`` lines or 100,000
    characters. Rows without a label, an id or a text take no part. With labels
    of one kind only, or none, every text gets a score near that kind, or 0.5.
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good IN (0, 1)").distinct()
              .join(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id")
              .where((F.length("text") <= 100_000) & (F.size(F.split("text", "\n")) <= sample_lines)))
    total = marked.count()
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample_documents / max(total, 1))
    rows = marked.where(drawn).select("good", "text").orderBy(F.xxhash64("text"), "good").toArrow()
    field = LineField(np.zeros((MEASURES, PARTS - 1)), np.zeros(3 * MEASURES * (PARTS + 1)), np.zeros((2, 2)))
    if not len(rows):
        return field
    label = rows["good"].to_numpy().astype(np.int64)
    counts, sizes, found = measured_lines(utf8(rows["text"].combine_chunks()))
    # Even steps between the rarest values, so that measures which are nearly always the same still have parts.
    low, high = np.quantile(found, (0.01, 0.99), axis=0)
    field.edges = low[:, None] + (high - low)[:, None] * np.linspace(0, 1, PARTS + 1)[1:-1]
    parts = field.parts(found, counts)
    of_document = np.repeat(label, counts)
    good = of_document.copy()
    for again in range(relabelled + 1):
        field.fit(parts, counts, good)
        likely = field.good_lines(parts, counts)
        worst = np.repeat(np.minimum.reduceat(likely, np.cumsum(counts) - counts), counts)
        good = np.where(of_document == 1, 1, ((likely > 0.5) & (likely > worst)).astype(np.int64))
    field.curve = _curve(good_share(likely, counts, sizes), label)
    return field


def quality_of(field: LineField) -> Column:
    """Function of a text column that gives each text's score between 0 and 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(field.score(utf8(texts)), pa.float64())
    return score


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: the id and ``score``, higher for likelier good ones.

    One row per input row. Null texts count as empty ones, which are scored as
    one empty line.
    """
    return docs.select(F.col(id_col), quality_of(field)(F.col(text_col)).alias("score"))
