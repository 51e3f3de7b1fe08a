"""Streaming jobs: fact append, monthly trend, daily channel fraud and
per-customer totals, each kept current from the transaction stream.

Every job runs with an available-now trigger (process what has arrived,
then stop); the same function started again on the same folders continues
from its checkpoint.  Labels are a fixed table joined to the stream
(stream-static left join), so label fan-out matches the batch fact.  The
labels may be given as a raw feed path or as a staged frame; at scale pass
the bucketed table from ``bucket_labels`` so no micro-batch re-shuffles
the labels.
Aggregations run in update mode: each micro-batch emits only the groups it
changed, with partial aggregation before the state shuffle, so a customer
holding a large share of the rows adds one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.fact import fact_transactions
from cardlens.operators.staging import stage_fraud_labels, stage_transactions
from cardlens.operators.summaries import customer_value_of_totals
from cardlens.sources.raw import read_parquet_feed
from cardlens.schemas import RAW_LABELS
from cardlens.streaming.sources import (latest_by_key, read_or_empty, run_to_end,
                                        transaction_stream, upsert_log_writer)


def _labels(spark: SparkSession, labels) -> DataFrame:
    """Staged labels: a raw label feed path, or an already staged frame such
    as the bucketed table from ``bucket_labels``."""
    if isinstance(labels, DataFrame):
        return labels.select("transaction_id", "is_fraud")
    return stage_fraud_labels(read_parquet_feed(spark, labels, RAW_LABELS))


def bucket_labels(spark: SparkSession, labels_path: str, database: str, name: str,
                  buckets: int, path: str | None = None) -> DataFrame:
    """Store the staged labels as a table bucketed and sorted by
    transaction_id, and return it.

    Joined to a stream, a bucketed label table is read without a shuffle:
    each micro-batch shuffles only its own rows into the bucket layout,
    instead of re-shuffling every label.  Use as many buckets as the
    streaming query's shuffle partitions.
    """
    staged = stage_fraud_labels(read_parquet_feed(spark, labels_path, RAW_LABELS))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = (staged.write.mode("overwrite").format("parquet")
              .bucketBy(buckets, "transaction_id").sortBy("transaction_id"))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def _labelled_stream(spark, source, labels, max_files):
    staged = stage_transactions(transaction_stream(spark, source, max_files))
    return fact_transactions(staged, _labels(spark, labels))


def append_fact(spark: SparkSession, source: str, labels, table: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage and label arriving transactions and append them to the fact table."""
    fact = _labelled_stream(spark, source, labels, max_files_per_trigger)
    query = (fact.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(table))
    run_to_end(query)
    return read_or_empty(spark, table, fact.schema)


def _maintain(spark, groups: DataFrame, keys, values, table, checkpoint) -> DataFrame:
    query = (groups.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert_log_writer(table))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return latest_by_key(spark, table, keys, values, groups.schema)


def monthly_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly value and count of the raw stream (no label join)."""
    staged = stage_transactions(transaction_stream(spark, source, max_files_per_trigger))
    groups = (staged.groupBy(F.date_format(F.to_date("transaction_ts"), "yyyy-MM")
                             .alias("year_month"))
              .agg(F.sum("amount").alias("monthly_value"),
                   F.count(F.lit(1)).alias("monthly_txns")))
    return _maintain(spark, groups, ["year_month"], ["monthly_value", "monthly_txns"],
                     table, checkpoint)


def channel_daily_fraud(spark: SparkSession, source: str, labels, table: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    fact = _labelled_stream(spark, source, labels, max_files_per_trigger)
    groups = (fact.groupBy("date_key", "channel")
              .agg(F.count(F.lit(1)).alias("txn_count"),
                   F.count("is_fraud").alias("labelled_txns"),
                   F.count_if(F.col("is_fraud")).alias("fraud_txns"),
                   F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_exposure")))
    return _maintain(spark, groups, ["date_key", "channel"],
                     ["txn_count", "labelled_txns", "fraud_txns", "fraud_exposure"],
                     table, checkpoint)


def customer_totals(spark: SparkSession, source: str, labels, table: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    fact = _labelled_stream(spark, source, labels, max_files_per_trigger)
    groups = (fact.where(F.col("client_id").isNotNull()).groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("txn_count"),
                   F.sum("amount").alias("total_value"),
                   F.max("date_key").alias("last_txn_date")))
    return _maintain(spark, groups, ["client_id"],
                     ["txn_count", "total_value", "last_txn_date"], table, checkpoint)


def customer_value(spark: SparkSession, source: str, labels, table: str,
                   checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Value, decile and share of every customer, kept current from the stream.

    A run reads the new transactions and the stored totals, not the old transactions.
    """
    return customer_value_of_totals(customer_totals(spark, source, labels, table, checkpoint, max_files_per_trigger))
