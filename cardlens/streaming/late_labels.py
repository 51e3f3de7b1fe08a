"""The fact kept current while transactions and their labels both stream in.

Labels often come weeks after their payments, and sometimes before. Neither side
waits: a transaction stands in the fact at once, without a label, and a label that
is early is kept until its transaction comes. Nothing expires, so nothing can come
too late, and no state has to fit into the memory of the stream.

Each transaction is stored with the number of its labels of either kind. Reading
the fact repeats a row once per label, as the batch join does, but without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.staging import stage_fraud_labels, stage_transactions
from cardlens.schemas import FACT_COLUMNS, RAW_LABELS
from cardlens.streaming.blocks import BlockTable
from cardlens.streaming.sources import feed_stream, run_to_end, transaction_stream

COUNTS = ("fraud_labels", "clear_labels")


def with_new_rows(old: DataFrame, transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored rows after new transactions and labels came in.

    A label without a transaction waits in a row that has no ``transaction_ts``.
    """
    counted = labels.groupBy("transaction_id").agg(
        F.count_if("is_fraud").alias("fraud_labels"), F.count_if(~F.col("is_fraud")).alias("clear_labels"))
    # All copies of a transaction hold the same counts.
    known = old.groupBy("transaction_id").agg(*(F.max(c).alias(c) for c in COUNTS))
    sums = known.union(counted).groupBy("transaction_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
    arrived = old.where("transaction_ts IS NOT NULL").select(*transactions.columns).union(transactions)
    return (arrived.join(sums, "transaction_id", "full_outer")
            .withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in COUNTS}))


def labelled_fact(stored: DataFrame) -> DataFrame:
    """The rows of the fact: each transaction once per label, or once with ``is_fraud`` NULL."""
    def repeated(label: bool, times: str) -> Column:
        return F.array_repeat(F.lit(label), F.col(times).cast("int"))
    return (stored.where("transaction_ts IS NOT NULL").withColumn("date_key", F.to_date("transaction_ts"))
            .withColumn("is_fraud", F.explode_outer(F.concat(repeated(True, "fraud_labels"), repeated(False, "clear_labels"))))
            .select(*FACT_COLUMNS))


def keep_fact_current(spark: SparkSession, transactions: str, labels: str, table: str, checkpoint: str,
                      block_ids: int = 1_000_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what both feeds delivered since the last run, and return the fact.

    ``transactions`` and ``labels`` are the folders where files of the raw feeds
    land. The result doesn't depend on the order of arrival or on how the feeds are
    cut into deliveries; started again after a stop, the job goes on where it was.

    A block of the table holds ``block_ids`` successive transaction ids. As ids rise
    with time, a delivery changes the newest blocks and those that its late rows
    belong to, and leaves the others alone.
    """
    staged = stage_transactions(transaction_stream(spark, transactions, max_files_per_trigger))
    labelled = stage_fraud_labels(feed_stream(spark, labels, RAW_LABELS, max_files_per_trigger))
    block = F.coalesce(F.floor(F.col("transaction_id") / block_ids), F.lit(-1)).alias("block")
    schema = with_new_rows(spark.createDataFrame([], staged.schema).withColumns({c: F.lit(0).cast("long") for c in COUNTS}),
                           spark.createDataFrame([], staged.schema), spark.createDataFrame([], labelled.schema)).select("*", block).schema
    stored = BlockTable(spark, table, schema)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        old = stored.rows(batch_id, batch.select(block).distinct())
        # Staged labels are never NULL, so only transactions lack one.
        merged = with_new_rows(old, batch.where("is_fraud IS NULL").select(*staged.columns),
                               batch.where("is_fraud IS NOT NULL").select(*labelled.columns))
        stored.replace(batch_id, merged.select("*", block))
        batch.unpersist()

    query = (staged.unionByName(labelled, allowMissingColumns=True).writeStream.foreachBatch(take_in)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return labelled_fact(stored.rows())
