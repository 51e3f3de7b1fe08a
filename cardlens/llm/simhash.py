"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes. The index therefore holds positional bytes: pairs that
meet there are counted by the positional bytes they share, those below four are
dropped, and the bit distance of the rest is checked.

A posting list for each single byte would hold a 256th of all fingerprints, and
its pairs would grow with the square of the corpus. Any four positions contain
one of the twenty triples in ``TRIPLES``, so the lists are kept per triple of
positional bytes: they lose no pair and are 65,536 times shorter.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cardlens.llm.components import connected_components
from cardlens.llm.tables import stored
from cardlens.llm.words import utf8

SEED = 42
BYTES = 8


def _triples() -> list[tuple[int, ...]]:
    """Triples of byte positions, one of which lies in any four positions.

    The positions form three rings; a triple lies in one ring, or has two
    positions in a ring and one in the next.
    """
    ring = [0, 0, 0, 1, 1, 1, 2, 2]

    def chosen(triple):
        r = sorted(ring[p] for p in triple)
        return len(set(r)) == 1 or (len(set(r)) == 2 and (r[1] + 1) % 3 == (r[0] if r[1] == r[2] else r[2]))
    return [t for t in combinations(range(BYTES), 3) if chosen(t)]


TRIPLES = _triples()


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased. Shingles count as often as they occur; a text shorter
    than one shingle is hashed whole, and one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[i:j], SEED) for i, j in zip(starts, last)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), BYTES * 255):  # 255 hashes at a time fit counts of one byte
        bits = np.unpackbits(hashes[part:part + BYTES * 255].reshape(-1, BYTES), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    bits = np.packbits(2 * ones > len(hashes) // BYTES)
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def bucket_links(found: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one posting list as all near pairs would.

    Walks from fingerprint to fingerprint and drops those reached, so a dense
    list of n fingerprints gives n - 1 links rather than all its pairs.
    """
    left, links = np.unique(found.astype(np.int64)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            differ = left ^ here
            shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_bits
            near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= max_bits
            reached.extend(left[near])
            links += [(int(here), int(x)) for x in left[near]]
            left = left[~near]
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and name the group of near copies it is in.

    Returns one row per input row: the id, ``fingerprint`` (a long) and
    ``component_id``, the smallest id reachable over links between fingerprints
    that differ in ``max_bits`` bits or fewer (0 to 4). A null text counts as an
    empty one; all texts without words share fingerprint 0. A group whose ids
    are all null has a null ``component_id``.
    """
    if not 0 <= max_bits <= BYTES - 4:
        raise ValueError("max_bits must lie between 0 and 4")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def linked(lists: pa.Array) -> pa.Array:
        return pa.array([[{"a": a, "b": b} for a, b in bucket_links(x.values.to_numpy(), max_bits)] for x in lists],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    marked = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    masks = [sum(0xFF << 8 * p for p in t) for t in TRIPLES]
    keys = F.array(*(F.struct(F.lit(i).cast("byte").alias("triple"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("bytes")) for i, m in enumerate(masks)))
    postings = (distinct.select("fingerprint", F.explode(keys).alias("key"))
                .groupBy("key").agg(F.collect_list("fingerprint").alias("found")).where(F.size("found") > 1))
    links = postings.select(F.explode(linked("found")).alias("link")).select("link.a", "link.b")
    stars = connected_components(links)
    rooted = (distinct.join(stars, distinct.fingerprint == stars.node, "left")
              .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return (marked.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
