"""Global ranking without a single-partition window.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
Instead the rows are range-partitioned and sorted by Spark, each row's
position inside its partition is read from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits), and the
partition offsets come from a per-partition count table whose size is the
number of partitions, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import work_root

_ROW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], rank_col: str = "row_number",
                      count_col: str = "row_total") -> DataFrame:
    """Add the 1-based position of each row under ``order`` and the row total.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic.  The sorted rows are checkpointed once, so positions do
    not change if a lost partition is recomputed.
    """
    work_root(df.sparkSession)
    positioned = (df.orderBy(*order)
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    sizes = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, so the running
    # sum and the broadcast below stay small at any data size.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(count_col))
    ranked = (positioned.withColumn("_part", part)
              .join(F.broadcast(offsets), "_part")
              .withColumn(rank_col, F.col("_offset")
                          + F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1)
              .drop("_part", "_pos", "_offset"))
    return ranked


def ntile_of(rank: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position among ``total`` rows, with the
    same cut as SQL NTILE: consecutive buckets whose sizes differ by at most
    one, the larger ones first."""
    q = F.floor(total / F.lit(buckets))
    m = total - q * F.lit(buckets)
    big = m * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1).cast("long")
