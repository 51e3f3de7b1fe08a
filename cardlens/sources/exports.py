"""Flat CSV exports of the two JSON-shaped feeds.

Both are written as header CSV folders in the dialect of
``cardlens.sources.raw.read_csv_feed`` (free text quoted, inner quotes
doubled) and replaced on rerun; the returned frame is read back from the
written folder, so it shows exactly what a consumer of the file will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cardlens.sources.figures import report_figure
from cardlens.sources.raw import read_csv_feed, write_csv_feed

LABEL_FILE_SCHEMA = StructType([StructField("transaction_id", LongType()),
                                StructField("is_fraud", IntegerType())])
MCC_FILE_SCHEMA = StructType([StructField("mcc_code", StringType()),
                              StructField("mcc_description", StringType())])


def export_label_flags(spark: SparkSession, flags: DataFrame, path: str) -> DataFrame:
    """Write (transaction_id, is_fraud 0/1) rows and report how many were written."""
    write_csv_feed(flags.select("transaction_id", "is_fraud"), path)
    written = read_csv_feed(spark, path, LABEL_FILE_SCHEMA)
    report_figure(spark, path, "rows_written", written.count())
    return written


def export_mcc_lookup(spark: SparkSession, mcc: DataFrame, path: str) -> DataFrame:
    """Write (code as text, description) ordered by the code compared as text."""
    rows = mcc.select(F.col("mcc_code").cast("string").alias("mcc_code"),
                      "mcc_description").orderBy("mcc_code")
    write_csv_feed(rows, path)
    return read_csv_feed(spark, path, MCC_FILE_SCHEMA)
