"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Both halves of the vectors are quantised on their own; a pair of centroids is a
cell of the index. A query walks the cells by summed distance, with a heap, until
they hold the wanted share of all vectors, and what they hold is ranked exactly.

Distances stand for inner products: each half gets one more component that gives
all indexed halves the same length, and queries have 0 there. Equal vectors are
indexed once with their smallest ids, so a vector with many copies costs no more
than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import stored


#: Vectors and queries that one task compares at a time, at most.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4096


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has finite components only."""
    limit = F.lit(float("inf"))
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
            & F.exists(vector, lambda x: x != 0))


def centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; fewer than ``count`` where there are fewer points."""
    rng = np.random.default_rng(7)
    found = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = ((found ** 2).sum(axis=1) - 2 * points @ found.T).argmin(axis=1)
        for i in np.unique(nearest):
            found[i] = points[nearest == i].mean(axis=0)
    return found


@dataclass
class MultiIndex:
    """Centroids of the two halves, and the length that all halves are brought to."""

    first: np.ndarray
    second: np.ndarray
    reach: tuple[float, float]

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> MultiIndex:
        halves = np.array_split(sample, 2, axis=1)
        reach = tuple(float(np.sqrt((h ** 2).sum(axis=1).max())) for h in halves)
        return cls(*(centroids(cls._levelled(h, r), count) for h, r in zip(halves, reach)), reach)

    @staticmethod
    def _levelled(half: np.ndarray, reach: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(reach ** 2 - (half ** 2).sum(axis=1, keepdims=True), 0))
        return np.hstack([half, rest])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell of each indexed vector: the pair of its nearest centroids."""
        near = [((c ** 2).sum(axis=1) - 2 * self._levelled(h, r) @ c.T).argmin(axis=1)
                for h, r, c in zip(np.array_split(vectors, 2, axis=1), self.reach, (self.first, self.second))]
        return near[0] * len(self.second) + near[1]

    def visited(self, query: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
        """Cells by summed distance from the query, until they hold ``wanted`` vectors."""
        one, two = ((c ** 2).sum(axis=1) - 2 * c[:, :-1] @ h for h, c in
                    zip(np.array_split(query, 2), (self.first, self.second)))
        a, b = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        cells, held, heap = [], 0, [(one[a[0]] + two[b[0]], 0, 0)]
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cells.append(int(a[i]) * len(b) + int(b[j]))
            held += sizes[cells[-1]]
            if j + 1 < len(b):
                heapq.heappush(heap, (one[a[i]] + two[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (one[a[i + 1]] + two[b[0]], i + 1, 0))
        return cells


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[tuple]:
    """Each query's best vectors among those in cells that it visits."""
    points, cells = _matrix(vectors["vector"]), vectors["cell"].to_numpy()
    ids = vectors["ids"].to_pylist()
    asked, visits = _matrix(queries["query"]), queries["cells"].to_pylist()
    sizes = np.linalg.norm(points, axis=1)
    for part in range(0, len(asked), 256):
        scores = asked[part:part + 256] @ points.T
        for row, score in enumerate(scores, part):
            open_to = np.flatnonzero(np.isin(cells, visits[row]))
            if len(open_to) > k:
                # All that tie with the last place stay; the exact scores below may differ in the last digits.
                own = score[open_to]
                last = np.partition(own, len(own) - k)[len(own) - k]
                open_to = open_to[own >= last - 1e-9 * sizes[open_to].max() * np.linalg.norm(asked[row])]
            exact = (points[open_to] * asked[row]).sum(axis=1)
            found = sorted((-s, i) for s, v in zip(exact.tolist(), open_to) for i in ids[v])[:k]
            yield row, [i for _, i in found], [-s for s, _ in found]


def _of_one_length(rows: DataFrame, total: int, k: int, centroids_per_half: int, visited_share: float, sample_vectors: int) -> DataFrame:
    """The nearest neighbours among the ``total`` vectors of one length: ``query_id``, ``rank``, ``id``, ``score``."""
    rows = rows.withColumn("same", F.md5(F.concat_ws(",", F.col("vector").cast("array<string>"))))
    smallest = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    distinct = (rows.select("same", "vector", "id").distinct().withColumn("n", smallest).where(F.col("n") <= k + 1)
                .groupBy("same").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")))
    sample = (distinct.where(F.pmod(F.xxhash64("same"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample_vectors / max(total, 1)))
              .orderBy("same").select("vector").toArrow())
    if not len(sample):
        sample = distinct.orderBy("same").select("vector").limit(1).toArrow()
    index = MultiIndex.fit(_matrix(sample["vector"]), centroids_per_half)

    @F.arrow_udf("int")
    def cell_of(found: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(found)), pa.int32()) if len(found) else pa.array([], pa.int32())

    filed = stored(distinct.withColumn("cell", cell_of("vector")))
    held = np.zeros(len(index.first) * len(index.second), np.int64)
    for r in filed.groupBy("cell").count().collect():  # a row per cell
        held[r.cell] = r["count"]
    wanted = max(k + 1, int(np.ceil(visited_share * held.sum())))

    @F.arrow_udf("array<int>")
    def visits(asked: pa.Array) -> pa.Array:
        return pa.array([index.visited(q, held, wanted) for q in (_matrix(asked) if len(asked) else [])], pa.list_(pa.int32()))

    # A strip is all cells of one centroid of the first half. Large strips are cut into blocks.
    across = len(index.second)
    blocks = F.array(*(F.lit(int(n // BLOCK_VECTORS + 1)) for n in held.reshape(-1, across).sum(axis=1)))
    queries = rows.where("asks").select("id", "same").distinct()
    asked = queries.select("same").distinct().join(filed.select("same", F.col("vector").alias("query")), "same")
    asked_blocks = queries.select("same").distinct().count() // BLOCK_QUERIES + 1
    strip = F.floor(F.col("cell") / across).cast("int")
    left = (asked.withColumn("cells", visits("query"))
            .withColumn("strip", F.explode(F.array_distinct(F.transform("cells", lambda c: F.floor(c / across).cast("int")))))
            .withColumn("cells", F.expr(f"filter(cells, c -> c div {across} = strip)"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("strip")) - 1)))
            .withColumn("part", F.pmod(F.xxhash64("same"), F.lit(asked_blocks)).cast("int")))
    right = (filed.withColumn("strip", strip)
             .withColumn("block", F.pmod(F.xxhash64("same"), F.get(blocks, F.col("strip"))).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1)))))

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        same, found = queries["same"].to_pylist(), []
        if len(queries) and len(vectors):
            found = [(same[row], i, s) for row, ids, scores in _best(queries, vectors, k + 1) for i, s in zip(ids, scores)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"same": pa.array(columns[0], pa.string()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = "strip", "block", "part"
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "same string, id long, score double")
    order = F.desc("score"), F.col("id")
    best = (near.withColumn("n", F.row_number().over(Window.partitionBy("same").orderBy(*order))).where(F.col("n") <= k + 1)
            .groupBy("same").agg(F.collect_list(F.struct("id", "score")).alias("found")))
    return (queries.withColumnRenamed("id", "query_id").join(best, "same")
            .select("query_id", F.explode("found").alias("f")).where("f.id != query_id").select("query_id", "f.*")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", centroids_per_half: int = 16, visited_share: float = 0.7,
                       sample_vectors: int = 20_000) -> DataFrame:
    """Find the ``k`` rows with the largest inner product for each query row.

    ``is_query`` marks the rows that ask; all rows but the query itself may be
    found. The centroids are learned from about ``sample_vectors`` vectors; every
    vector is indexed. ``visited_share`` of all vectors is ranked per query:
    vectors without clusters need a large share for a good recall.

    Returns ``query_id``, ``rank`` from 1, the id and ``score`` in double
    precision; equal scores go to the smaller id. Null ids and vectors that are
    null, zero or hold null or non-finite components take no part. Vectors of
    different lengths have no inner product, so each length is searched on its
    own. Rows that repeat an id and a vector count once.
    """
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector"))))
    found = [_of_one_length(rows.where(F.size("vector") == r.length), r.total, k, centroids_per_half, visited_share, sample_vectors)
             for r in rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("total")).orderBy("length").collect()]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    return reduce(DataFrame.union, found or [none]).withColumnRenamed("id", id_col)
