"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
of its letters' vectors, each permuted (rotated) by its place, and a document is
the sum of its trigrams. A language's prototype is the sum of its documents'
unit vectors; a document belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
#: 0 stands for a gap between words, 1 to 26 for a to z; all other letters share the rest by code point.
SYMBOLS = 128
UNKNOWN = "und"
#: Unrelated vectors rarely have a larger cosine.
CHANCE = 2.5 / DIMENSIONS ** 0.5
#: Characters and documents turned into vectors at a time.
PART_CHARS, PART_DOCS = 1 << 19, 256


@cache
def _symbols() -> np.ndarray:
    """Symbol of every code point."""
    return np.fromiter((0 if not (c := chr(i)).isalpha() else i - 96 if "a" <= c <= "z" else 27 + i % 101
                        for i in range(0x110000)), np.uint8, 0x110000)


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(20).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))


def trigrams(text: str) -> np.ndarray:
    """Code of every trigram over letters and the gaps around words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    s = np.concatenate([[0], _symbols()[points], [0]]).astype(np.int32)
    s = s[np.concatenate([[True], (s[1:] != 0) | (s[:-1] != 0)])]
    return (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:] if len(s) > 2 else s[:0]


def document_vectors(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Unit vectors of the texts, in order, some at a time; zero where a text has no letter."""
    part: list[np.ndarray] = []
    for text in texts:
        part.append(trigrams(text or ""))
        if len(part) == PART_DOCS or sum(map(len, part)) > PART_CHARS:
            yield _bundled(part)
            part = []
    if part:
        yield _bundled(part)


def _bundled(part: list[np.ndarray]) -> np.ndarray:
    codes = np.concatenate(part)
    present = np.zeros(SYMBOLS ** 3, bool)
    present[codes] = True
    known = np.flatnonzero(present)
    place = np.zeros(SYMBOLS ** 3, np.int32)
    place[known] = np.arange(len(known))
    rows = np.repeat(np.arange(len(part)), [len(x) for x in part])
    counts = np.bincount(rows * len(known) + place[codes], minlength=len(part) * len(known))
    a, b, c = known // SYMBOLS ** 2, known // SYMBOLS % SYMBOLS, known % SYMBOLS
    letters = _letters()
    bound = np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]
    vectors = counts.reshape(len(part), len(known)).astype(np.float32) @ bound
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


@dataclass
class LanguageProfiles:
    """Prototypes of the learned languages; small enough to travel with each task."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self) -> Callable[[Column], Column]:
        """A function of a text column giving ``lang_pred`` and ``score``."""
        languages, prototypes = self.languages, self.prototypes.astype(np.float32)

        @F.arrow_udf("lang_pred string, score double")
        def nearest(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for vectors in document_vectors(texts.to_pylist()):
                if not languages:
                    names += [UNKNOWN] * len(vectors)
                    scores += [0.0] * len(vectors)
                    continue
                cosines = vectors @ prototypes.T
                best = cosines.argmax(axis=1)
                empty = ~vectors.any(axis=1)
                names += [UNKNOWN if e else languages[i] for i, e in zip(best, empty)]
                scores += np.clip(np.where(empty, 0, cosines.max(axis=1)), 0, 1).tolist()
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                              ["lang_pred", "score"])
        return nearest


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   docs_per_language: int = 4000) -> LanguageProfiles:
    """Learn a prototype of every language in ``lang_col``.

    About ``docs_per_language`` documents of each language are used, chosen by a
    hash of their text; a language with fewer gives all. Rows with a null text
    or language teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles([], np.zeros((0, DIMENSIONS)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = np.array(batch.column("lang").to_pylist(), object), 0
            for vectors in document_vectors(batch.column("text").to_pylist()):
                own = langs[at:at + len(vectors)]
                at += len(vectors)
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.record_batch({"lang": [lang] * DIMENSIONS, "at": np.arange(DIMENSIONS, dtype=np.int32), "x": total})

    summed = sample.mapInArrow(bundle, "lang string, at int, x double").groupBy("lang", "at").agg(F.sum("x").alias("x"))
    found = {r.lang: [x.x for x in sorted(r.v)] for r in
             summed.groupBy("lang").agg(F.collect_list(F.struct("at", "x")).alias("v")).collect()}
    languages = sorted(found)
    prototypes = np.array([found[x] for x in languages]).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(languages, prototypes / np.where(lengths > 0, lengths, 1))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict each document's language from its whole text.

    Returns one row per input row: the id, ``lang_pred`` and ``score``, the
    cosine between 0 and 1. A text that is null or has no letter gives ``und``
    and 0, as does every text if no language was learned. Equal cosines go to
    the language that sorts first.
    """
    return (docs.select(F.col(id_col), profiles.predict()(F.col(text_col)).alias("found"))
            .select(id_col, "found.*"))
