"""Deals rows to tasks by a key that nearly every row has to itself.

Grouping by such a key keeps a row for each of its values in memory. Summing before
the shuffle saves nothing then, and Spark sizes the tasks after it by bytes, of which
a short row has few. So the tasks are sized by rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task gets, more or less.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks ``rows`` should be dealt to. They are counted, so they should be stored."""
    return max(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)


def dealt_by_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with equal keys in the same task; more rows go to more tasks, not to larger ones."""
    return rows.repartition(tasks_for(rows), key)


def dealt_in_slices(rows: DataFrame, key: str, spread: str, sizes: DataFrame) -> DataFrame:
    """``rows`` with equal keys in the same task, except for keys whose rows would fill it.

    Those are cut into slices by the hash of ``spread``, and so are rows without a
    key. ``sizes`` holds each key and its number of ``rows``. The number of the
    slice is added as ``_slice``; grouping by it and the key needs no other shuffle.
    """
    tasks = tasks_for(rows)
    # At most one key for every ROWS_PER_TASK rows.
    large = sizes.toDF(key, "_size").where(F.col("_size") > ROWS_PER_TASK)
    slices = F.coalesce(F.ceil(F.col("_size") / ROWS_PER_TASK), F.when(F.col(key).isNull(), tasks), F.lit(1))
    return (rows.join(F.broadcast(large), key, "left")
            .select(*rows.columns, F.pmod(F.xxhash64(spread), slices).alias("_slice"))
            .repartition(tasks, key, "_slice"))
