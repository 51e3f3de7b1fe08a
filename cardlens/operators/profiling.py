"""Profiles of the raw feeds: per-column statistics and value frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, TimestampNTZType, TimestampType)

from cardlens.functions.parsing import ratio
from cardlens.schemas import SENSITIVE_COLUMNS


def _as_text(c, dtype):
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _distinct_counts(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, distinct non-NULL values) for every column.

    Each column gets its own single-column distinct (a columnar scan of that
    column only, deduplicated per task before the shuffle, in its own type),
    and the per-column counts are unioned; the branches run as independent
    stages.
    """
    out = None
    for f in df.schema.fields:
        c = F.col(f.name)
        part = (df.select(c).where(c.isNotNull()).distinct()
                .agg(F.count(F.lit(1)).alias("distinct_count"))
                .select(F.lit(table_name).alias("table_name"),
                        F.lit(f.name).alias("column_name"), "distinct_count"))
        out = part if out is None else out.unionByName(part)
    return out


def _shows_range(f) -> bool:
    """min / max are reported except for floating-point columns and for
    personal or card-security fields, whose values appear in no output."""
    return (not isinstance(f.dataType, (DoubleType, FloatType))
            and f.name not in SENSITIVE_COLUMNS)


def _column_stats(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, non-NULL count, min and max of every column in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"{f.name}__n"))
        if _shows_range(f):
            aggs += [_as_text(F.min(c), f.dataType).alias(f"{f.name}__min"),
                     _as_text(F.max(c), f.dataType).alias(f"{f.name}__max")]
    g = df.agg(*aggs)
    structs = []
    for f in df.schema.fields:
        hidden = not _shows_range(f)
        lo = F.lit(None).cast("string") if hidden else F.col(f"{f.name}__min")
        hi = F.lit(None).cast("string") if hidden else F.col(f"{f.name}__max")
        structs.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"{f.name}__n")).alias("null_count"),
            lo.alias("min_value"), hi.alias("max_value")))
    return g.select(F.inline(F.array(*structs)))


def column_profile(table_name: str, df: DataFrame, columns=None) -> DataFrame:
    """One row per column (all, or those named): NULLs, distinct values,
    range, unique/constant flags.

    min and max use each column's own order (numbers by value, text by code
    point, timestamps by time) and are written as text afterwards; they are
    left NULL for floating-point columns and for personal or card-security
    fields (card number, CVV, address, coordinates, ...), whose values must
    not reach any output.
    """
    if columns is not None:
        df = df.select(*columns)
    stats = _column_stats(table_name, df)
    distinct = _distinct_counts(table_name, df)
    joined = stats.join(distinct, ["table_name", "column_name"], "left")
    d = F.coalesce(F.col("distinct_count"), F.lit(0))
    return joined.select(
        "table_name", "column_name", "row_count", "null_count",
        ratio(F.col("null_count"), F.col("row_count")).alias("null_share"),
        d.alias("distinct_count"),
        ((F.col("null_count") == 0) & (d == F.col("row_count"))).alias("is_unique"),
        (d <= 1).alias("is_constant"),
        "min_value", "max_value")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = column_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def value_frequencies(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows per raw value (NULL being a value) for each (label, frame, column),
    most frequent first; values holding ',' are flagged as multi-valued."""
    out = None
    for label, df, column in columns:
        c = F.col(column).cast("string")
        part = (df.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(label).alias("column_name"), "value", "rows",
                        F.coalesce(F.col("value").contains(","), F.lit(False))
                        .alias("multi_valued")))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("column_name", F.desc("rows"), F.col("value").asc_nulls_last())


def error_category_frequencies(raw_transactions: DataFrame) -> DataFrame:
    """Single errors from the comma-joined error text, with the rows carrying
    each (once per row), the rows where it is the only error, and its share
    of all transaction rows."""
    parts = F.array_distinct(F.split(F.col("errors"), ",", -1))
    per_row = (raw_transactions.where(F.col("errors").isNotNull())
               .select(parts.alias("_parts"))
               .select(F.explode("_parts").alias("error"),
                       (F.size("_parts") == 1).alias("_sole")))
    g = per_row.groupBy("error").agg(F.count(F.lit(1)).alias("rows_with_error"),
                                     F.count_if("_sole").alias("sole_error_rows"))
    total = raw_transactions.agg(F.count(F.lit(1)).alias("_all"))
    return (g.crossJoin(F.broadcast(total))
            .select("error", "rows_with_error", "sole_error_rows",
                    ratio(F.col("rows_with_error"), F.col("_all")).alias("share_of_rows")))
