"""Ranked search for many items at once, with the terms dealt to owners in a pipeline.

Documents are indexed in slices of bounded size. The terms of the items are split
among owners, rare terms first. Bundles of items visit one owner after the other
and carry their documents' scores so far; each owner adds what its terms are worth
and hands the bundle on. The last owner picks the best documents.

Only documents that met a term travel, and of these only the ones that can still
reach the best ``k`` of their slice with all terms to come.

Scores are whole numbers, see ``term_weight`` and ``length_norm``, so they don't
depend on the order of the sums.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import stored
from cardlens.llm.words import utf8

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Documents and postings that a slice holds, unless one document has more.
SLICE_DOCS, SLICE_POSTINGS = 8192, 1_000_000
#: What any term adds for one occurrence in the item stays below its weight times this.
MOST_GAIN = 1_000_000
INDEX = "slice long, term int, docs array<int>, times array<int>, ids array<long>, lengths array<long>"
CARRIED = "slice long, bundle int, item int, docs array<int>, scores array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(length: int, documents: int, terms: int) -> int:
    """A document's length in percent of the mean, drawn a quarter of the way towards 100."""
    return 25 + 75 * length * documents // terms


def _sliced_index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Postings of the terms in ``numbers``, a row per slice and term.

    One more row per slice, with the term -1, holds the ids and lengths of its
    documents. Places in ``docs`` count within the slice.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, lengths, postings, held = None, [], [], {}, 0

        def handed() -> pa.RecordBatch:
            n = len(postings)
            return pa.record_batch([
                pa.array([first] * (n + 1), pa.int64()), pa.array([-1, *postings], pa.int32()),
                pa.array([None, *(p[0] for p in postings.values())], pa.list_(pa.int32())),
                pa.array([None, *(p[1] for p in postings.values())], pa.list_(pa.int32())),
                pa.array([ids] + [None] * n, pa.list_(pa.int64())), pa.array([lengths] + [None] * n, pa.list_(pa.int64()))],
                ["slice", "term", "docs", "times", "ids", "lengths"])
        for batch in batches:
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("id").to_pylist(), utf8(batch.column("text"))):
                terms = terms_of(text)
                if not terms:
                    continue
                if first is None:
                    first = row
                times = Counter(terms)
                for term in times.keys() & numbers.keys():
                    places, counts = postings.setdefault(numbers[term], ([], []))
                    places.append(len(ids))
                    counts.append(times[term])
                    held += 1
                ids.append(doc_id)
                lengths.append(len(terms))
                if len(ids) >= SLICE_DOCS or held >= SLICE_POSTINGS:
                    yield handed()
                    first, ids, lengths, postings, held = None, [], [], {}, 0
        if ids:
            yield handed()
    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(index, INDEX)


def _dealt(holding: dict[int, int], owners: int) -> dict[int, int]:
    """Owner of each term: rare terms first, each owner with about as many postings."""
    total, so_far, owner = sum(holding.values()), 0, {}
    for term, n in sorted(holding.items(), key=lambda t: (t[1], t[0])):
        owner[term] = min(so_far * owners // max(total, 1), owners - 1)
        so_far += n
    return owner


def _visit(items: list[dict[int, int]], bundle_items: int, weights: dict[int, int], owner: dict[int, int], stage: int,
           last: bool, documents: int, terms: int, k: int):
    """One owner's work on a bundle: adds its terms' worth to the scores carried so far."""
    # Which items want a term, and how often.
    wanted: dict[tuple[int, int], list[tuple[int, int]]] = {}
    to_come = [0] * len(items)
    for i, item in enumerate(items):
        for term, times in item.items():
            if term in owner and owner[term] == stage:
                wanted.setdefault((i // bundle_items, term), []).append((i % bundle_items, times))
            elif term in owner and owner[term] > stage:
                to_come[i] += MOST_GAIN * weights[term] * times

    def visit(key: tuple, carried: pa.Table, postings: pa.Table) -> pa.Table:
        slice_id, bundle = (k.as_py() for k in key)
        found = {t: i for i, t in enumerate(postings["term"].to_pylist())}
        lengths = postings["lengths"][found[-1]].values.to_pylist()
        norms = np.array([8 * length_norm(n, documents, terms) for n in lengths], np.int64)
        ids = postings["ids"][found[-1]].values
        scores = np.zeros((min(bundle_items, len(items) - bundle * bundle_items), len(norms)), np.int64)
        for item, docs, score in zip(carried["item"].to_pylist(), carried["docs"], carried["scores"]):
            scores[item % bundle_items, docs.values.to_numpy()] = score.values.to_numpy()
        for term, row in found.items():
            asking = wanted.get((bundle, term))
            if asking:
                docs, times = postings["docs"][row].values.to_numpy(), postings["times"][row].values.to_numpy().astype(np.int64)
                worth = weights[term] * (1_000_000_000 * times // (1000 * times + norms[docs]))
                for item, asked in asking:
                    scores[item, docs] += asked * worth
        scores[:, np.asarray(ids.is_null())] = 0
        rows = []
        for item, own in enumerate(scores, bundle * bundle_items):
            kept = np.flatnonzero(own)
            if len(kept) > k:
                least = np.partition(own[kept], len(kept) - k)[len(kept) - k]
                kept = kept[own[kept] + to_come[item] >= least]
            if len(kept):
                rows.append((item, kept, own[kept]))
        if last:
            return pa.table({"item": np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]).astype(np.int32),
                             "id": pa.concat_arrays([ids.take(pa.array(r[1])) for r in rows] or [pa.array([], pa.int64())]),
                             "score": np.concatenate([r[2] for r in rows] or [np.empty(0, np.int64)])})
        return pa.table([pa.array([slice_id] * len(rows), pa.int64()), pa.array([bundle] * len(rows), pa.int32()),
                         pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                         pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["slice", "bundle", "item", "docs", "scores"])
    return visit


def _ranked(docs: DataFrame, texts: list[str], k: int, owners: int, bundle_items: int) -> DataFrame:
    """The best documents for each of ``texts``, which are named by their places: ``item``, ``id``, ``score``."""
    spark = docs.sparkSession
    counted = [Counter(terms_of(t.encode())) for t in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    items = [{numbers[t]: n for t, n in c.items()} for c in counted]
    index = stored(_sliced_index(docs, numbers))
    size = index.where("term = -1").agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    documents, terms = size[0] or 0, size[1] or 0
    holding = {r.term: r.n for r in index.where("term >= 0").groupBy("term").agg(F.sum(F.size("docs")).alias("n")).collect()}
    weights = {term: term_weight(documents, n) for term, n in holding.items()}
    owner = _dealt(holding, owners)
    owned = spark.createDataFrame([*owner.items(), *((-1, stage) for stage in range(owners))], "term int, owner int")
    bundles = F.sequence(F.lit(0), F.lit((len(items) - 1) // bundle_items))
    postings = index.join(F.broadcast(owned), "term").withColumn("bundle", F.explode(bundles))
    carried = spark.createDataFrame([], CARRIED)
    for stage in range(owners):
        last = stage == owners - 1
        visit = _visit(items, bundle_items, weights, owner, stage, last, documents, terms, k)
        carried = (carried.groupBy("slice", "bundle").cogroup(postings.where(F.col("owner") == stage).groupBy("slice", "bundle"))
                   .applyInArrow(visit, "item int, id long, score long" if last else CARRIED))
    return carried


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", owners: int = 3, bundle_items: int = 256,
                   block_chars: int = 4_000_000) -> DataFrame:
    """Find the ``k`` documents with the highest scores for each item.

    The score sums, over the item's terms with their repeats, the term's weight
    times a gain that grows with its occurrences in the document and falls with
    the document's length. The items are the queries; they are taken in blocks of
    about ``block_chars`` characters, so that what travels with a task stays
    bounded.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``, above
    0; equal scores go to the smaller id. Documents without an id count in the
    statistics but are not returned. Null and empty texts hold no terms and don't
    count. Rows that repeat an id are documents of their own, and so are items.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                                      f"item int, {item_col} {asked.schema['item_id'].dataType.simpleString()}")
            best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
            found.append(_ranked(texts, [r.text for r in rows], k, owners, bundle_items).withColumn("rank", best)
                         .where(F.col("rank") <= k).join(F.broadcast(names), "item")
                         .select(item_col, "rank", F.col("id").alias(id_col), "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"{item_col} {asked.schema['item_id'].dataType.simpleString()}, rank int, {id_col} long, score long")
    return reduce(DataFrame.union, found)
