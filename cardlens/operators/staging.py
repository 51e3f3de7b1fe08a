"""Staging: type and clean each raw feed, one output row per input row.

Nothing is filtered, merged or deduplicated here; repeated rows stay
repeated so the checks downstream can see them.  Allow-list projections keep
personal and card-security fields out of every staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import parsing


def stage_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("transaction_id"),
        F.col("date").alias("transaction_ts"),
        "client_id",
        "card_id",
        parsing.money(F.col("amount")).alias("amount"),
        parsing.channel(F.col("use_chip")).alias("channel"),
        "merchant_id",
        "merchant_city",
        "merchant_state",
        F.col("mcc").alias("mcc_code"),
        F.col("errors").alias("error_category"),
    )


def stage_users(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("client_id"),
        "current_age",
        "gender",
        parsing.money(F.col("yearly_income")).alias("yearly_income"),
        parsing.money(F.col("total_debt")).alias("total_debt"),
        "credit_score",
        "num_credit_cards",
    )


def stage_cards(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("card_id"),
        "client_id",
        "card_brand",
        "card_type",
        parsing.month_start(F.col("expires")).alias("expiry_date"),
        parsing.exact_flag(F.col("has_chip"), "YES").alias("has_chip"),
        "num_cards_issued",
        parsing.money(F.col("credit_limit")).alias("credit_limit"),
        parsing.month_start(F.col("acct_open_date")).alias("acct_open_date"),
    )


def stage_mcc(raw: DataFrame) -> DataFrame:
    return raw.select("mcc_code", F.col("description").alias("mcc_description"))


def stage_fraud_labels(raw: DataFrame) -> DataFrame:
    return raw.select("transaction_id",
                      parsing.label_flag(F.col("label")).alias("is_fraud"))


def label_flags(raw: DataFrame) -> DataFrame:
    """The label feed as (transaction_id, is_fraud 0/1), one row per entry."""
    return raw.select("transaction_id",
                      parsing.label_flag(F.col("label")).cast("int").alias("is_fraud"))
