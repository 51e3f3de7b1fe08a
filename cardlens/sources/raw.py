"""Typed reads of the raw feeds.

Parquet feeds are checked against the declared schema from the file footers
(no data is scanned for the check) and then projected by name, so Catalyst
still prunes unused columns and pushes filters into the scan.  CSV feeds are
bound by header name: the header decides the column order, the declared
schema decides every type, and a missing column or an unreadable value fails
the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.schemas import RAW_FEEDS


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or delivers it with another type."""


def check_schema(actual: StructType, declared: StructType, source: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_parquet_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet feed, failing on a missing or mistyped declared column."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def feed_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the five raw feeds from ``data_dir`` with its declared schema."""
    return read_parquet_feed(spark, feed_path(data_dir, table), RAW_FEEDS[table])


def read_feeds(spark: SparkSession, data_dir: str, tables=None) -> dict[str, DataFrame]:
    return {t: read_feed(spark, data_dir, t) for t in (tables or RAW_FEEDS)}


# CSV dialect of the delivered text feeds: double quotes around any field
# holding a comma, quote or line break, inner quotes doubled, NULL as an
# empty unquoted field, spaces kept as written.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


# Marker the reader substitutes for a quoted empty field, so an empty text
# ("") stays distinct from NULL (an empty unquoted field).
_EMPTY_TEXT = "\u0000"

#: Rows of one written file. A file with line breaks inside fields is read by one task.
ROWS_PER_FILE = 1_000_000


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field may hold a line break: some line then has an odd number of quotes, or a lone carriage return."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | line.rlike("(?s)\r.")
    return bool(spark.read.text(path, lineSep="\n").agg(F.bool_or(broken)).first()[0])


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV feed, binding columns by header name.

    The header of the feed is read first (one line), the declared types are
    laid over it in the header's order, and the data is read in FAILFAST
    mode with header enforcement so a renamed column or a value that cannot
    be read as its declared type stops the job.

    Large files are split between tasks unless a field holds a line break, for
    which all lines are looked at first.
    """
    header = spark.read.options(header="true", multiLine="true").csv(path).schema
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [name for name in declared if name not in header.fieldNames()]
    if missing:
        raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
    ordered = StructType([
        StructField(name, declared.get(name, StringType()), True)
        for name in header.fieldNames()])
    df = (spark.read.options(**CSV_OPTIONS)
          .option("mode", "FAILFAST")
          .option("enforceSchema", "false")
          .option("multiLine", _breaks_lines(spark, path))
          .option("emptyValue", _EMPTY_TEXT)
          .schema(ordered)
          .csv(path))

    def restore(f):
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(c)
        return c.alias(f.name)
    return df.select(*[restore(f) for f in schema.fields])


def write_csv_feed(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a header CSV folder in the dialect ``read_csv_feed`` reads."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "false").option("maxRecordsPerFile", rows_per_file).csv(path))
