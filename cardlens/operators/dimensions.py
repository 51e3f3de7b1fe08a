"""Dimensions: customer bands, card tenure, merchant groups and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import bands, parsing

# Fixed snapshot date for tenure and recency, so reruns agree.
SNAPSHOT = dt.date(2019, 10, 31)
# Calendar span of the date dimension: first day, and the day after the last.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2019, 11, 1)


def dim_customer(users: DataFrame) -> DataFrame:
    return users.select(
        "client_id",
        "current_age",
        bands.age_band(F.col("current_age")).alias("age_band"),
        "gender",
        "yearly_income",
        bands.income_band(F.col("yearly_income")).alias("income_band"),
        "total_debt",
        parsing.rounded_ratio(F.col("total_debt"), F.col("yearly_income"), 2)
        .alias("debt_to_income"),
        "credit_score",
        bands.credit_band(F.col("credit_score")).alias("credit_band"),
        "num_credit_cards",
    )


def dim_card(cards: DataFrame, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    days = F.datediff(F.lit(snapshot), F.col("acct_open_date"))
    tenure = F.round(days.cast("decimal(10,0)") / F.lit(365.25).cast("decimal(6,2)"), 1)
    return cards.select(
        "card_id", "client_id", "card_brand", "card_type", "has_chip",
        "num_cards_issued", "credit_limit", "expiry_date", "acct_open_date",
        tenure.cast("double").alias("account_tenure_years"),
    )


def dim_mcc(mcc: DataFrame) -> DataFrame:
    return mcc.select("mcc_code", "mcc_description",
                      bands.mcc_group(F.col("mcc_code")).alias("mcc_group"))


def calendar_attributes(day: F.Column) -> list:
    """Calendar columns of a date, as the date dimension holds them."""
    return [
        F.year(day).cast("long").alias("year"),
        F.quarter(day).cast("long").alias("quarter"),
        F.month(day).cast("long").alias("month_num"),
        F.date_format(day, "MMM").alias("month_name"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        (F.dayofweek(day) - 1).cast("long").alias("day_of_week"),
        F.date_format(day, "EEE").alias("day_name"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
    ]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end_exclusive: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end_exclusive), generated by ``range``."""
    n_days = (end_exclusive - start).days
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(max(n_days, 0))
            .select(day.alias("date_key"))
            .select("date_key", *calendar_attributes(F.col("date_key"))))
