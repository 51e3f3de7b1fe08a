"""Removal of word passages that occur more than once in a corpus.

Works level by level on windows of doubling length. A window can only repeat if
the shorter windows inside it repeat, so each level looks only where the level
before found a repetition, until the wanted length is reached or no candidate is
left.

No level looks at all of its windows. From each window of the wanted length it
takes the one part of its own length whose hash is smallest. Equal windows choose
the same part, so no repetition is lost, and only about one part in fourteen is
shuffled at first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import Stored, stored, stored_by
from cardlens.llm.words import utf8, word_hashes

#: Odd multiplier of the rolling window hash, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: Windows that a task hands on together.
ROWS_AT_A_TIME = 100_000
#: A window hash with more than one in so many of the repeated windows is dealt to several tasks.
#: Fewer hashes than this can be that frequent, so their table is small whatever the corpus.
SHARES = 1000


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` word hashes, built by doubling."""
    if len(words) < length:
        return words[:0]
    if length == 1:
        return words
    half = length // 2
    first = window_hashes(words, half)
    second = first if length % 2 == 0 else window_hashes(words, length - half)
    n = len(words) - length + 1
    return first[:n] * np.uint64(pow(BASE, length - half, 1 << 64)) + second[half:half + n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread window hashes evenly, so that their order is as good as random."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def level_lengths(window: int, shortest: int) -> list[int]:
    """Window lengths of the levels: each twice the one before (less one if odd), up to ``window``."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def smallest_parts(parts: np.ndarray, inside: int) -> np.ndarray:
    """Position of the smallest, then first, of each ``inside`` neighbouring part hashes."""
    if len(parts) < inside:
        return np.empty(0, np.int64)
    at, reach = np.arange(len(parts)), 1
    while reach < inside:
        step = min(reach, inside - reach)
        left, right = at[:-step], at[step:]
        at = np.where(parts[right] < parts[left], right, left)
        reach += step
    return at


def level_parts(words: np.ndarray, window: int, length: int, shorter: int | None = None,
                repeated: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the parts of ``length`` words that a level compares.

    From the second level on, only windows whose part of ``shorter`` words starts at
    one of ``repeated`` take part.
    """
    parts = mixed(window_hashes(words, length))
    at = smallest_parts(parts, window - length + 1)
    if shorter is not None:
        again = np.zeros(len(words), bool)
        again[repeated] = True
        at = at[again[smallest_parts(mixed(window_hashes(words, shorter)), window - shorter + 1)]]
    at = np.unique(at)
    return at, parts[at]


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Whether each word lies in a window of ``length`` from one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _repeated(windows: DataFrame) -> DataFrame:
    """Per document, the starts of windows whose hash occurs more than once."""
    again = Stored(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")).rows
    share = (again.agg(F.sum("n")).first()[0] or 0) // SHARES + 1
    again = again.select("hash", F.expr(f"n div {share}").alias("most"))

    def of_part(part):
        """The hash under which a part of a frequent hash is joined; part 0 keeps the plain one."""
        return F.when(part > 0, F.xxhash64("hash", part)).otherwise(F.col("hash")).alias("hash")

    dealt = F.pmod(F.xxhash64("key", "start"), F.coalesce("most", F.lit(0)) + 1)
    parts = again.select("hash", F.explode(F.sequence(F.lit(0).cast("long"), "most")).alias("part"))
    return (windows.join(F.broadcast(again.where("most > 0")), "hash", "left").select(of_part(dealt), "key", "start")
            .join(parts.select(of_part(F.col("part"))), "hash", "left_semi")
            .groupBy("key").agg(F.collect_set("start").alias("starts")))


def _batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(("hash", "key", "start"), map(np.concatenate, zip(*found)))))


def _windows(rows: DataFrame, hashes_of) -> DataFrame:
    """One row per window that ``hashes_of`` picks from a document's words."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("starts") if "starts" in batch.schema.names else [None] * len(batch)
            keys = batch.column("key").to_numpy()
            found, held = [], 0
            for key, text, known in zip(keys, utf8(batch.column("text")), starts):
                words = (text or b"").split()
                at, hashes = hashes_of(word_hashes(words), None if known is None else known.values.to_numpy())
                found.append((hashes.view(np.int64), np.full(len(at), key), at.astype(np.int32)))
                held += len(at)
                if held > ROWS_AT_A_TIME:
                    yield _batch(found)
                    found, held = [], 0
            if held:
                yield _batch(found)
    return rows.mapInArrow(scan, "hash long, key long, start int")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35, shortest: int = 9) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    A window counts as repeated if its word sequence also starts anywhere else,
    in the same document or another; all windows are judged on the input text.
    The first level compares windows of at most ``shortest`` words; the result
    doesn't depend on it.

    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``kept``
    (the remaining words joined by one space) and ``spans`` (start and end word
    of each removed stretch). Null and empty texts have no words. Rows that
    repeat an id and text are copies of each other and lose their long passages.
    """
    # Every level joins its findings to the texts, which are therefore shuffled once, by a key that no two rows share.
    texts = stored_by(docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"),
                                  F.col(text_col).alias("text")), "key")
    shorter, repeated = None, None
    for length in level_lengths(window, shortest):
        rows = texts.select("key", "text")
        if repeated is not None:
            rows = rows.join(repeated, "key")

        def compared(words, starts, length=length, shorter=shorter):
            return level_parts(words, window, length, shorter, starts)

        repeated = _repeated(_windows(rows, compared))
        if length < window:
            repeated = stored(repeated)
            if repeated.isEmpty():
                break
        shorter = length

    @F.arrow_udf("n_words long, n_removed long, kept string, spans array<struct<start:int,end:int>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(utf8(texts), starts):
            words = (text or b"").split()
            gone = covered(found.values.to_numpy() if found.is_valid else np.empty(0, np.int64), window, len(words))
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
            out.append({"n_words": len(words), "n_removed": int(gone.sum()), "kept": kept.decode(),
                        "spans": [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()),
                                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return (texts.join(repeated, "key", "left")
            .select(F.col("id").alias(id_col), cut("text", "starts").alias("cut")).select(id_col, "cut.*"))
