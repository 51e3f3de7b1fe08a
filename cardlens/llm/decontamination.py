"""Finds benchmark passages in documents, also when they were lightly edited.

The filter is the q-gram lemma. A copy of a passage of m characters with k edits
keeps at least (m - q + 1) - k * q of its q-grams, and the places where text and
passage share them lie on at most k + 1 neighbouring diagonals (position in the
text less position in the passage). Shared q-grams are counted in overlapping
bands of diagonals; bands below the bound hold no such copy, and a banded
alignment decides about the others.

Texts are compared in lower case with every run of white space and punctuation
as one space; the characters compared are the bytes of their UTF-8 form.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a q-gram, which are compared as one integer. The longer ones filter
#: better; passages too short for their bound are found by the shorter ones.
Q, SHORT_Q = 8, 4
#: Bits of the hash by which most other q-grams of a text are told apart quickly.
FILTER_BITS = 20
GAPS = bytes.maketrans((string.punctuation + string.whitespace).encode(), b" " * 38)


def normalised(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(GAPS).split())


def qgrams(text: bytes, q: int = Q) -> np.ndarray:
    """Every q-gram of a text, as an integer; ``q`` is 4 or 8."""
    grams = np.frombuffer(text, np.uint8)
    if len(grams) < q:
        return np.empty(0, np.uint64)
    for size, wide in ((1, np.uint16), (2, np.uint32), (4, np.uint64)):
        if size < q:
            grams = grams[:-size].astype(wide) | grams[size:].astype(wide) << wide(8 * size)
    return grams.astype(np.uint64, copy=False)


def kept_qgrams(length: int, edits: int, q: int) -> int:
    """How many q-grams at least survive that many edits."""
    return length - q + 1 - edits * q


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def banded_edits(passage: bytes, text: bytes, width: int, budget: int) -> int:
    """Fewest edits that turn ``passage`` into a part of ``text``.

    Looks at alignments whose diagonals lie between 0 and ``width`` only; part
    of the text before and after the copy is free. Stops with a number above
    ``budget`` as soon as none within it can follow.
    """
    a = np.frombuffer(passage, np.uint8)
    b = np.zeros(len(a) + width + 1, np.uint8)
    b[:min(len(text), len(b))] = np.frombuffer(text, np.uint8)[:len(b)]
    differ = np.lib.stride_tricks.sliding_window_view(b, width + 1)[:len(a)] != a[:, None]
    steps = np.arange(width + 1)
    row = np.zeros(width + 2, np.int64)
    row[-1] = len(a) + width  # beyond the band
    for i, unlike in enumerate(differ):
        now = np.minimum(row[:-1] + unlike, row[1:] + 1)
        now -= steps
        np.minimum.accumulate(now, out=now)
        row[:-1] = now + steps
        if i % 8 == 7 and row.min() > budget:
            break
    return int(row.min())


@dataclass
class PassageIndex:
    """The q-grams of a block of benchmark passages, of bounded size."""

    q: int
    ids: list
    texts: list[bytes]
    edits: np.ndarray       # the edit budget of each passage
    needed: np.ndarray      # the q-grams that a copy within the budget keeps
    grams: np.ndarray       # distinct q-grams, sorted
    first: np.ndarray       # where the postings of each begin
    owner: np.ndarray       # passage of each posting
    offset: np.ndarray      # position of each posting in its passage
    likely: np.ndarray      # filter by hash

    @classmethod
    def of(cls, items: list[tuple], error_rate: float, q: int) -> PassageIndex:
        """Index normalised passages, for each of which the bound must be above 0."""
        lengths = np.array([len(t) for _, t in items], np.int64)
        edits = (lengths * error_rate).astype(np.int64)
        found = [qgrams(t, q) for _, t in items]
        every = np.concatenate([*found, np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        grams, first = np.unique(every[order], return_index=True)
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[_slot(grams)] = True
        return cls(q, [i for i, _ in items], [t for _, t in items], edits, kept_qgrams(lengths, edits, q), grams,
                   np.append(first, len(every)), np.repeat(np.arange(len(items)), [len(x) for x in found])[order],
                   np.concatenate([*(np.arange(len(x)) for x in found), np.empty(0, np.int64)])[order].astype(np.int64), likely)

    def search(self, text: bytes) -> list[tuple]:
        """Id and edits of every passage that the normalised text holds, by the best copy."""
        grams = qgrams(text, self.q)
        at = np.flatnonzero(self.likely[_slot(grams)])
        if not len(at):
            return []
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[place] == grams[at]
        at, place = at[same], place[same]
        n = self.first[place + 1] - self.first[place]
        posting = np.repeat(self.first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner = self.owner[posting]
        # Bands start every width diagonals and are two widths wide, so any k + 1 neighbours lie in one.
        width = self.edits[owner] + 1
        band = (np.repeat(at, n) - self.offset[posting] + (1 << 32)) // width
        keys, shared = np.unique(np.concatenate([owner << 40 | band, owner << 40 | (band - 1)]), return_counts=True)
        passage = keys >> 40
        best: dict[int, int] = {}
        for p, b in zip(passage[shared >= self.needed[passage]], (keys & (1 << 40) - 1)[shared >= self.needed[passage]]):
            if best.get(p) == 0:
                continue
            width = int(self.edits[p]) + 1
            start = int(b) * width - (1 << 32)
            part = text[max(start, 0):start + 2 * width + len(self.texts[p])]
            edits = 0 if self.texts[p] in part else banded_edits(
                self.texts[p], b"\0" * max(-start, 0) + part, 2 * width, int(self.edits[p]))
            if edits <= self.edits[p]:
                best[p] = min(edits, best.get(p, edits))
        return [(self.ids[p], e) for p, e in sorted(best.items())]


def _search_of(items: list[tuple], error_rate: float) -> Callable[[Column], Column]:
    """Search for the passages of ``items``, each by the longest q-grams whose bound holds for it."""
    split: dict[int, list[tuple]] = {Q: [], SHORT_Q: []}
    for item, text in ((i, normalised(t)) for i, t in items):
        if len(text) >= Q:
            q = Q if kept_qgrams(len(text), int(len(text) * error_rate), Q) > 0 else SHORT_Q
            if kept_qgrams(len(text), int(len(text) * error_rate), q) < 1:
                raise ValueError(f"error_rate {error_rate} is too high to find a passage of {len(text)} characters")
            split[q].append((item, text))
    indexes = [PassageIndex.of(own, error_rate, q) for q, own in split.items() if own]

    @F.arrow_udf("array<struct<item_id:long,edits:int>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[{"item_id": i, "edits": e} for index in indexes for i, e in index.search(text)]
                         for text in (normalised(t.as_py()) for t in texts)],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))
    return search


def passage_searches(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", error_rate: float = 0.1,
                     block_chars: int = 4_000_000) -> Iterator[Callable[[Column], Column]]:
    """Functions of a text column that list the passages found, one per block.

    The benchmark is the query set. It is measured first and taken in blocks of
    about ``block_chars`` characters, so that what travels with a task stays
    bounded however large the benchmark is.
    """
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield _search_of([(r.id, r.text) for r in rows], error_rate)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  error_rate: float = 0.1) -> DataFrame:
    """List the benchmark passages that documents hold.

    A passage counts as held if ``error_rate`` of its characters or fewer were
    edited. Returns one row per input row and passage: the id, ``item_id`` and
    ``edits``, the fewest found. Null and empty texts hold none; passages that
    are null or have fewer than 8 characters are never found.
    """
    found = None
    for search in passage_searches(benchmark, error_rate=error_rate):
        part = (docs.select(F.col(id_col), search(F.col(text_col)).alias("found"))
                .select(id_col, F.explode("found").alias("found")).select(id_col, "found.item_id", "found.edits"))
        found = part if found is None else found.union(part)
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", error_rate: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for search in passage_searches(benchmark, error_rate=error_rate):
        docs = docs.where(F.size(search(F.col(text_col))) == 0)
    return docs
