"""Patterns that go before fraud: merchants where cards were stolen, and test payments."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.dealing import dealt_by_key
from cardlens.operators.measures import measure_parts, measure_projection
from cardlens.session import work_root

DAY = 86_400_000_000  # microseconds


def _visits(fact: DataFrame) -> DataFrame:
    """Each merchant that a card visited, once, with ``stolen``: whether the card later saw fraud.

    What a stolen card did from its first fraud on doesn't count.
    """
    # Apart from each other, so that only fraud rows need the labels.
    pairs = fact.groupBy("card_id", "merchant_id").agg(F.min("transaction_ts").alias("first_visit"))
    first_fraud = fact.where("is_fraud").groupBy("card_id").agg(F.min("transaction_ts").alias("first_fraud")).where("first_fraud IS NOT NULL")
    return (pairs.join(first_fraud, "card_id", "left").where("first_fraud IS NULL OR first_visit < first_fraud")
            .select("card_id", "merchant_id", F.col("first_fraud").isNotNull().alias("stolen")))


def merchants_behind_stolen_cards(fact: DataFrame, rounds: int = 30, unseen_cards: int = 10) -> DataFrame:
    """Merchants that best explain which cards later saw fraud.

    Every stolen card splits a blame of 1 among the merchants it visited before, in
    proportion to their suspicion; a merchant's suspicion is its blame over its
    cards, with ``unseen_cards`` added so that few cards don't make it suspect. This
    is repeated until merchants that only share customers with a bad one are cleared.

    Only visits of stolen cards take part in the rounds, and these are few.
    """
    work_root(fact.sparkSession)
    visits = _visits(fact).persist(StorageLevel.MEMORY_AND_DISK)
    merchants = visits.groupBy("merchant_id").agg(F.count("*").alias("cards"), F.count_if("stolen").alias("stolen_cards")).checkpoint()
    # Stored by card, the links stay where they are. Suspicions are stored too, so that
    # Spark knows their size and sends them to the links while they are small.
    links = dealt_by_key(visits.where("stolen AND merchant_id IS NOT NULL").select("card_id", "merchant_id"), "card_id").persist(StorageLevel.MEMORY_AND_DISK)
    links.count()
    visits.unpersist()
    of_card = Window.partitionBy("card_id")
    blamed, stored = links.withColumn("suspicion", F.lit(1.0)), [links]
    for number in range(1, rounds + 1):
        shares = blamed.withColumn("share", F.col("suspicion") / F.sum("suspicion").over(of_card))
        blame = shares.groupBy("merchant_id").agg(F.sum("share").alias("blame")).join(merchants.select("merchant_id", "cards"), "merchant_id")
        blame = blame.select("merchant_id", "blame", (F.col("blame") / (F.col("cards") + unseen_cards)).alias("suspicion"))
        if number % 5 == 0 or number == rounds:
            blame = blame.checkpoint()
        suspicions = blame.select("merchant_id", "suspicion").persist(StorageLevel.MEMORY_AND_DISK)
        suspicions.count()
        stored.append(suspicions)
        blamed = links.join(suspicions, "merchant_id")
    for table in stored:
        table.unpersist()
    return (merchants.join(blame, "merchant_id", "left")
            .select("merchant_id", "cards", "stolen_cards", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("blame", "suspicion"))))


def fraud_after_test_payments(fact: DataFrame, large: int = 100, small: int = 10) -> DataFrame:
    """Fraud in large online payments by how many small ones the card made in the 24 hours before.

    A small payment is looked up on its own day and on the next, so the rows of a
    busy card are spread over its days.
    """
    online = fact.where("channel = 'Online'").select(
        "transaction_id", "card_id", "amount", "is_fraud", F.unix_micros(F.col("transaction_ts").cast("timestamp")).alias("at"))
    is_large, is_small = F.col("amount") >= large, (F.col("amount") > 0) & (F.col("amount") < small)
    day = F.floor(F.col("at") / DAY)
    spread = (online.where(is_large | is_small).dropDuplicates(["transaction_id"])
              .withColumn("day", F.explode(F.when(is_small, F.array(day, day + 1)).otherwise(F.array(day)))))
    last_day = Window.partitionBy("card_id", "day").orderBy("at").rangeBetween(1 - DAY, Window.currentRow)
    names = ("labelled_txns", "fraud_txns", "fraud_rate", "fraud_exposure")
    return (spread.withColumn("test_payments", F.count_if(is_small).over(last_day)).where(is_large)
            .groupBy("test_payments")
            .agg(F.count("*").alias("large_txns"), F.sum("amount").cast("decimal(22,2)").alias("large_value"), *measure_parts(names))
            .select("test_payments", "large_txns", "large_value", *measure_projection(names)))
