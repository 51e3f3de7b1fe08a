"""Spending sessions per card, kept current while transactions stream in.

Sessions are stored in pieces that end at midnight, with their payments. Rows that
arrive, however late, change only the months they belong to, whose pieces are built
anew from their payments. Reading joins pieces that meet at midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators.staging import stage_transactions
from cardlens.streaming.blocks import BlockTable
from cardlens.streaming.sources import run_to_end, transaction_stream

#: Days that are stored, and replaced, together.
BLOCK_DAYS = 30
PAYMENT = ("transaction_id", "transaction_ts", "merchant_id", "amount")


def day_pieces(payments: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions of each card within each day; a payment delivered more than once counts once.

    ``payments`` holds ``card_id`` and the columns of ``PAYMENT``.
    """
    # A row just at the end of the gap still belongs to the session, while Spark's windows leave it out.
    session = F.session_window("transaction_ts", f"{gap_minutes} minutes 1 microsecond")
    return (payments.withColumn("day", F.unix_date(F.to_date("transaction_ts")).cast("long"))
            .groupBy("card_id", "day", session.alias("window")).agg(F.collect_set(F.struct(*PAYMENT)).alias("payments"))
            .select("card_id", "payments", F.floor(F.col("day") / BLOCK_DAYS).alias("block")))


def joined_sessions(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """One row per session, from the pieces of all days."""
    times = F.col("payments")["transaction_ts"]
    zero = F.lit(0).cast("decimal(22,2)")
    own = Window.partitionBy("card_id").orderBy("start")
    summed = pieces.select(
        "card_id", F.array_min(times).alias("start"), F.array_max(times).alias("end"), F.size("payments").alias("n"),
        F.array_distinct(F.col("payments")["merchant_id"]).alias("merchants"),
        F.aggregate("payments", zero, lambda total, p: (total + p["amount"]).cast("decimal(22,2)")).alias("value"))
    begins = F.coalesce(F.col("start") > F.lag("end").over(own) + F.expr(f"INTERVAL {gap_minutes} MINUTES"), F.lit(True))
    return (summed.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(own))
            .groupBy("card_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("txn_count"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("merchants")))).cast("long").alias("merchants"),
                 F.sum("value").cast("decimal(22,2)").alias("total_value"))
            .drop("session"))


def card_sessions(spark: SparkSession, source: str, table: str, checkpoint: str, gap_minutes: int = 60,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the transactions that arrived since the last run, and return all sessions.

    A session is a longest run of a card's payments in which each follows the one
    before by at most ``gap_minutes``. The order of arrival doesn't matter, and a run
    that stopped is simply started again.
    """
    payments = stage_transactions(transaction_stream(spark, source, max_files_per_trigger)).select("card_id", *PAYMENT)
    stored = BlockTable(spark, table, day_pieces(spark.createDataFrame([], payments.schema), gap_minutes).schema)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = day_pieces(batch, gap_minutes).select("block").distinct()
        old = stored.rows(batch_id, touched).select("card_id", F.inline("payments")).select("card_id", *PAYMENT)
        stored.replace(batch_id, day_pieces(old.union(batch), gap_minutes))
        batch.unpersist()

    query = (payments.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return joined_sessions(stored.rows(), gap_minutes)
