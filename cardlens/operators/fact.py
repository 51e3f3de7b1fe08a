"""The transaction fact and the star join that attaches dimension attributes.

The label join is a left equi-join on transaction_id: every transaction is
kept, unmatched rows carry is_fraud NULL (unlabelled), labels matching no
transaction vanish and repeated labels fan out.  Labels are about two thirds
of the fact, so both sides shuffle on the key (sort-merge join); adaptive
execution splits any skewed partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.schemas import FACT_COLUMNS


def fact_transactions(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    joined = transactions.join(labels, "transaction_id", "left")
    return joined.select(
        "transaction_id",
        F.to_date("transaction_ts").alias("date_key"),
        *[c for c in FACT_COLUMNS if c not in ("transaction_id", "date_key")])


# Dimension -> (join key, attributes it can contribute).
DIMENSION_ATTRIBUTES = {
    "customer": ("client_id", ("current_age", "age_band", "gender", "yearly_income",
                               "income_band", "total_debt", "debt_to_income",
                               "credit_score", "credit_band", "num_credit_cards")),
    "card": ("card_id", ("card_brand", "card_type", "has_chip", "num_cards_issued",
                         "credit_limit", "expiry_date", "acct_open_date",
                         "account_tenure_years")),
    "mcc": ("mcc_code", ("mcc_description", "mcc_group")),
    "date": ("date_key", ("year", "quarter", "month_num", "month_name", "year_month",
                          "day_of_week", "day_name", "is_weekend")),
}

# The calendar is a fixed span of days, whatever the data volume, so it alone is
# broadcast by hint. The others are left to the planner, which broadcasts them
# under the measured size threshold and otherwise shuffles (with skew splitting
# for hot customers).
BOUNDED_DIMENSIONS = ("date",)

STAR_ATTRIBUTES = ("age_band", "income_band", "credit_band", "gender", "card_brand",
                   "card_type", "has_chip", "mcc_group", "year_month", "day_name",
                   "is_weekend")


def attribute_owner(attribute: str) -> str:
    for dim, (_, attrs) in DIMENSION_ATTRIBUTES.items():
        if attribute in attrs:
            return dim
    raise KeyError(f"unknown dimension attribute: {attribute}")


def star_join(fact: DataFrame, dims: dict[str, DataFrame],
              attributes=STAR_ATTRIBUTES) -> DataFrame:
    """Fact rows with the requested dimension attributes, one row per fact row.

    Only the dimensions that own a requested attribute are joined.  The
    customer always comes from the fact's client_id, never from the card's
    owner.  A key with no dimension row leaves that dimension's attributes
    NULL.  Dimension keys are unique, so the left joins never add rows.
    """
    wanted: dict[str, list[str]] = {}
    for attr in attributes:
        wanted.setdefault(attribute_owner(attr), []).append(attr)
    out = fact
    for dim, attrs in wanted.items():
        key = DIMENSION_ATTRIBUTES[dim][0]
        side = dims[dim].select(key, *attrs)
        if dim in BOUNDED_DIMENSIONS:
            side = F.broadcast(side)
        out = out.join(side, key, "left")
    return out.select(*fact.columns, *[a for a in attributes])
