"""Toxicity severity by cumulative-link ordinal regression.

A document's features are its distinct words and their beginnings, each counted by
the distinct words that have it. One weight per feature serves all grades: the chance of a grade above k is the logistic function
of the summed weights less the k-th of a row of ordered thresholds. The result is
the expected severity, the sum of those chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features of their own.
BEGINNINGS = (4, 5)
#: Distinct words whose weight a task remembers.
REMEMBERED = 500_000


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def telling_features(documents: list[set[str]], toxic: np.ndarray, least_texts: int = 3,
                     least_z: float = 4.0) -> dict[str, float]:
    """Features that are clearly more or less frequent in toxic documents, with their log odds ratio.

    Equal documents count once, and a feature must occur in ``least_texts``, so
    that the rare words of one much copied document tell nothing. The test is the
    signed root of the likelihood ratio, which also holds for a feature that one
    kind lacks altogether: rare abusive words are mostly of that sort.
    """
    found, n = (Counter(), Counter()), np.zeros(2)
    for words, t in {(frozenset(words), int(t)) for words, t in zip(documents, toxic)}:
        n[t] += 1
        found[t].update({f for w in words for f in features(w)})
    n = np.maximum(n, 1)
    names = sorted(f for f in found[0] | found[1] if found[0][f] + found[1][f] >= least_texts)
    counts = np.array([[found[0][f], found[1][f]] for f in names], float).reshape(-1, 2)
    cells, sums = np.stack([counts, n - counts]), np.stack([counts.sum(axis=1), n.sum() - counts.sum(axis=1)])
    expected = sums[:, :, None] * n / n.sum()
    ratio = 2 * (cells * np.log(np.where(cells > 0, cells, 1) / np.where(cells > 0, expected, 1))).sum(axis=(0, 2))
    odds = np.log((counts + 0.5) / (n - counts + 0.5)) @ np.array([-1, 1])
    return {f: float(o) for f, o, r in zip(names, odds, ratio) if r >= least_z ** 2}


def severity_grades(documents: list[set[str]], toxic: np.ndarray, grades: int = 4, least_odds: float = 3.0) -> np.ndarray:
    """Grade toxic documents by how many words they hold that clean ones lack.

    Clean documents have grade 0. Toxic ones are ranked by their distinct words
    with a feature of log odds ratio ``least_odds`` or more, and split as evenly
    as ties allow into the grades above.
    """
    harsh = {f for f, odds in telling_features(documents, toxic).items() if odds >= least_odds}
    count = np.array([sum(any(f in harsh for f in features(w)) for w in words) for words in documents])
    result = np.zeros(len(documents), np.int64)
    if toxic.any():
        bounds = np.quantile(count[toxic], np.arange(1, grades - 1) / (grades - 1))
        result[toxic] = 1 + np.searchsorted(bounds, count[toxic], side="left")
    return result


@dataclass
class SeverityModel:
    """Weights of the telling features, and the ordered thresholds."""

    weights: dict[str, float]
    thresholds: np.ndarray

    @classmethod
    def fit(cls, documents: list[set[str]], grades: np.ndarray, steps: int = 500, rate: float = 0.1,
            ridge: float = 1e-4) -> SeverityModel:
        """Fit weights and thresholds together by gradient steps (Adam)."""
        names = {f: i for i, f in enumerate(telling_features(documents, grades > 0))}
        found = [[names[f] for w in sorted(words) for f in features(w) if f in names] for words in documents]
        rows = np.repeat(np.arange(len(documents)), [len(x) for x in found])
        columns = np.array([i for x in found for i in x], np.int64)
        top = max(1, int(grades.max(initial=0)))
        above = grades[:, None] > np.arange(top)
        n = max(1, len(grades))
        # The first threshold and the logarithms of the gaps between the others keep their order.
        x = np.concatenate([np.zeros(len(names)), [1.0], np.full(top - 1, -0.5)])
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1):
            w, gaps = x[:len(names)], np.exp(x[len(names) + 1:])
            thresholds = x[len(names)] + np.concatenate([[0], np.cumsum(gaps)])
            score = np.bincount(rows, w[columns], minlength=len(grades))
            at = np.concatenate([np.full((len(grades), 1), np.inf), score[:, None] - thresholds,
                                 np.full((len(grades), 1), -np.inf)], axis=1)
            chance = 1 / (1 + np.exp(-np.clip(at, -35, 35)))
            chance[:, 0], chance[:, -1] = 1, 0
            own = np.arange(len(grades)), grades
            low, high = chance[own], chance[grades * 0 + own[0], grades + 1]
            likely = np.maximum(low - high, 1e-12)
            # Slope of -log(likelihood) along each threshold; the score moves against them.
            slope = np.zeros((len(grades), top))
            has, more = grades > 0, grades < top
            slope[own[0][has], grades[has] - 1] += (low * (1 - low) / likely)[has]
            slope[own[0][more], grades[more]] -= (high * (1 - high) / likely)[more]
            by_threshold = slope.sum(axis=0) / n
            later = np.cumsum(by_threshold[::-1])[::-1]
            gradient = np.concatenate([
                np.bincount(columns, -slope.sum(axis=1)[rows], minlength=len(names)) / n + ridge * w,
                later[:1], later[1:] * gaps])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
            x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        thresholds = x[len(names)] + np.concatenate([[0], np.cumsum(np.exp(x[len(names) + 1:]))])
        return cls({f: float(x[i]) for f, i in names.items()}, thresholds[:above.shape[1]])

    def predict(self, least_chance: float = 0.2) -> Callable[[Column], Column]:
        """A function of a text column giving ``severity``, ``grade`` and ``toxic``.

        A text is called toxic from a chance of ``least_chance`` on: below one
        half, as a missed toxic text costs more than a second look at a clean one.
        """
        weights, thresholds = self.weights, self.thresholds

        @F.arrow_udf("severity double, grade int, toxic boolean")
        def severity(texts: pa.Array) -> pa.Array:
            result = []
            known: dict[str, float] = {}
            for text in texts:
                score = []
                for word in set(WORD.findall((text.as_py() or "").lower())):
                    weight = known.get(word)
                    if weight is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        weight = known[word] = sum(weights.get(f, 0.0) for f in features(word))
                    if weight:
                        score.append(weight)
                chance = 1 / (1 + np.exp(np.clip(thresholds - fsum(score), -35, 35)))
                result.append({"severity": float(chance.sum()), "grade": int((chance >= 0.5).sum()),
                               "toxic": bool(chance[0] >= least_chance)})
            return pa.array(result, pa.struct([("severity", pa.float64()), ("grade", pa.int32()), ("toxic", pa.bool_())]))
        return severity


def learn_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", docs_per_label: int = 2000) -> SeverityModel:
    """Fit a model on about ``docs_per_label`` documents of each label, 0 and 1.

    They are chosen by a hash of their id; a label with fewer gives all. Null
    labels, ids and texts are left out. Without any labelled document the model
    has no features and calls every text clean.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, docs_per_label / sizes.get(1, 1)).otherwise(docs_per_label / sizes.get(0, 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
            .join(F.broadcast(chosen), "id").orderBy("id", "text", "label").collect())
    toxic = np.array([r.label == 1 for r in rows], bool)
    documents = [set(WORD.findall(r.text.lower())) for r in rows]
    if not rows:
        return SeverityModel({}, np.array([np.inf]))
    return SeverityModel.fit(documents, severity_grades(documents, toxic))


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict how severe the toxicity of each whole text is.

    Returns one row per input row: the id, ``severity`` (the expected grade),
    ``grade`` (the highest that is more likely reached than not) and ``toxic``. A
    null text counts as an empty one.
    """
    return docs.select(F.col(id_col), model.predict()(F.col(text_col)).alias("found")).select(id_col, "found.*")
