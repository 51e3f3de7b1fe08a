"""Exports the fact so that reading one customer or one day opens few files.

Rows are ordered along a curve that fills the plane of customers and days: it
visits each quarter of the plane before the next, each quarter of that, and so on.
Cut into files, neighbours on the curve share both a range of customers and a range
of days, and readers skip files by the ranges in their footers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each axis has two to this power steps.
LEVELS = 6


def _step(values: DataFrame, column: str) -> Column:
    """Step of a value on its axis, 0 to 2^LEVELS - 1; each holds about as many distinct values."""
    steps = 1 << LEVELS
    number = F.unix_date(column) if dict(values.dtypes)[column] == "date" else F.col(column)
    cuts = values.select(number.cast("long").alias("v")).distinct().agg(
        F.percentile_approx("v", [i / steps for i in range(1, steps)], 10_000)).first()[0] or []
    # The place among the cuts is put together from its binary digits, the highest first.
    at = F.lit(0)
    ends = F.array(*map(F.lit, cuts)) if cuts else None
    for level in reversed(range(LEVELS if cuts else 0)):
        at = at + F.when(number > F.get(ends, (at + (1 << level) - 1).cast("int")), 1 << level).otherwise(0)
    return F.coalesce(at, F.lit(0))


def _on_curve(first: Column, second: Column) -> Column:
    """Place on the curve: the binary digits of both steps in turn."""
    place = F.lit(0)
    for level in range(LEVELS):
        for axis, step in enumerate((second, first)):
            place = place + F.shiftright(step, level).bitwiseAND(F.lit(1)) * (1 << 2 * level + axis)
    return place


def export_for_drillthrough(fact: DataFrame, path: str, files: int = 256) -> DataFrame:
    """Write the fact to about ``files`` files under ``path`` and describe each of them.

    Choose ``files`` so that one holds some 100 MB, and 256 or more. An earlier
    export is replaced.
    """
    place = _on_curve(_step(fact, "client_id"), _step(fact, "date_key"))
    order = "_place", "client_id", "date_key", "transaction_id"
    (fact.withColumn("_place", place).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place")
     .write.mode("overwrite").option("compression", "zstd").parquet(path))
    return (fact.sparkSession.read.schema(fact.schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count("*").alias("row_count"), *(f(c).alias(f"{edge}_{c}") for c in ("client_id", "date_key")
                                                    for edge, f in (("first", F.min), ("last", F.max)))))
