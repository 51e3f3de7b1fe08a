"""Declared schemas of the five raw feeds and the columns of every model table.

Raw feeds are always read against these schemas, bound by column name; a
missing or differently typed column fails the read instead of being guessed.
"""

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_TRANSACTIONS = _schema(
    ("id", LongType()), ("date", TimestampNTZType()), ("client_id", LongType()),
    ("card_id", LongType()), ("amount", StringType()), ("use_chip", StringType()),
    ("merchant_id", LongType()), ("merchant_city", StringType()),
    ("merchant_state", StringType()), ("zip", DoubleType()), ("mcc", LongType()),
    ("errors", StringType()))

RAW_USERS = _schema(
    ("id", LongType()), ("current_age", LongType()), ("retirement_age", LongType()),
    ("birth_year", LongType()), ("birth_month", LongType()), ("gender", StringType()),
    ("address", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("per_capita_income", StringType()), ("yearly_income", StringType()),
    ("total_debt", StringType()), ("credit_score", LongType()),
    ("num_credit_cards", LongType()))

RAW_CARDS = _schema(
    ("id", LongType()), ("client_id", LongType()), ("card_brand", StringType()),
    ("card_type", StringType()), ("card_number", StringType()), ("expires", StringType()),
    ("cvv", StringType()), ("has_chip", StringType()), ("num_cards_issued", LongType()),
    ("credit_limit", StringType()), ("acct_open_date", StringType()),
    ("year_pin_last_changed", LongType()), ("card_on_dark_web", StringType()))

RAW_MCC = _schema(("mcc_code", LongType()), ("description", StringType()))

RAW_LABELS = _schema(("transaction_id", LongType()), ("label", StringType()))

# Raw table name -> declared schema.
RAW_FEEDS = {
    "card_transactions": RAW_TRANSACTIONS,
    "cardholders": RAW_USERS,
    "payment_cards": RAW_CARDS,
    "merchant_codes": RAW_MCC,
    "fraud_labels": RAW_LABELS,
}

# Personal and card-security fields that no written table may carry.
SENSITIVE_COLUMNS = (
    "card_number", "cvv", "address", "latitude", "longitude", "per_capita_income",
    "birth_year", "birth_month", "retirement_age", "year_pin_last_changed",
    "card_on_dark_web", "zip")

FACT_COLUMNS = (
    "transaction_id", "date_key", "transaction_ts", "client_id", "card_id", "mcc_code",
    "amount", "channel", "merchant_id", "merchant_city", "merchant_state",
    "error_category", "is_fraud")

# Model table -> number of columns it is written with.
MODEL_TABLE_WIDTHS = {
    "fact_transactions": 13, "dim_customer": 11, "dim_card": 10, "dim_mcc": 3,
    "dim_date": 9, "customer_value": 8, "monthly_trend": 5,
}
