"""Exact values at given ranks, without sorting: histograms refined around each rank.

One pass counts the rows in equal parts of the range that still holds a wanted
rank; the part that holds it becomes the next range. What reaches the driver is a
row per part, whatever the size of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000


@dataclass
class _Search:
    """Looks for the row at ``rank`` among those that equal ``known`` and then lie in ``low`` to ``high``."""

    rank: int
    known: tuple[int, ...]
    low: int
    high: int

    @property
    def step(self) -> int:
        return (self.high - self.low) // PARTS + 1

    def part(self, order: list[str]):
        """Number of a row's part, NULL outside of the range."""
        column = F.col(order[len(self.known)])
        inside = column.between(self.low, self.high)
        for name, value in zip(order, self.known):
            inside &= F.col(name) == value
        return F.when(inside, F.floor((column - self.low) / self.step))


def rows_at_ranks(rows: DataFrame, order: list[str], ranks: list[int]) -> list[tuple[int, ...]]:
    """The values of ``order``, two whole-number columns or more, of the rows at ``ranks`` (from 1) under that order.

    ``order`` must tell all rows apart and hold no nulls; no rank may exceed the number of rows.
    """
    if not ranks:
        return []
    edges = rows.agg(*(f(c) for c in order for f in (F.min, F.max))).first()
    bounds = [(edges[2 * i], edges[2 * i + 1]) for i in range(len(order))]
    searches = [_Search(rank, (), *bounds[0]) for rank in ranks]
    while open_searches := [s for s in searches if len(s.known) < len(order)]:
        parts = F.array(*(F.struct(F.lit(i).alias("search"), s.part(order).alias("part")) for i, s in enumerate(open_searches)))
        counted = (rows.select(F.explode(F.filter(parts, lambda p: p["part"].isNotNull())).alias("p"))
                   .groupBy("p.search", "p.part").count().orderBy("search", "part").collect())
        for number, s in enumerate(open_searches):
            for _, part, count in (r for r in counted if r.search == number):
                if s.rank <= count:
                    break
                s.rank -= count
            low, step = s.low + part * s.step, s.step
            s.low, s.high = low, min(low + step - 1, s.high)
            if step == 1:
                s.known += (low,)
                if len(s.known) < len(order):
                    s.low, s.high = bounds[len(s.known)]
    return [s.known for s in searches]
