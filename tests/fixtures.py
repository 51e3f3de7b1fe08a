"""A small hand-made star: four customers, four cards, six transactions.

All rows are made up for the tests.  Snapshot 2019-10-31.
"""

from __future__ import annotations

import datetime as dt
import os

from cardlens.schemas import RAW_CARDS, RAW_LABELS, RAW_MCC, RAW_TRANSACTIONS, RAW_USERS

T = dt.datetime

USERS = [
    # id, age, retirement_age, birth_year, birth_month, gender, address, lat, lon,
    # per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards
    (1, 24, 67, 1995, 1, "Female", "1 Test Way", 1.0, 2.0, "$20000", "$29999", "$15000", 579, 2),
    (2, 25, 67, 1994, 2, "Male", "2 Test Way", 1.0, 2.0, "$20000", "$30000", "$4350", 580, 1),
    (3, 65, 67, 1954, 3, "Female", "3 Test Way", 1.0, 2.0, "$20000", "$100000", "$0", 800, 3),
    (4, 54, 67, 1965, 4, "Male", "4 Test Way", 1.0, 2.0, "$20000", "$0", "$500", 739, 1),
]

CARDS = [
    # id, client_id, brand, type, number, expires, cvv, has_chip, issued, limit, opened,
    # pin_year, dark_web
    (10, 1, "Visa", "Debit", "4000000000000010", "12/2022", "123", "YES", 1, "$1000", "10/2019", 2019, "No"),
    (20, 2, "Mastercard", "Credit", "5000000000000020", "1/2024", "456", "YES", 2, "$5000", "01/2010", 2015, "No"),
    (21, 2, "Visa", "Debit (Prepaid)", "4000000000000021", "06/2025", "789", "NO", 1, "$50", "01/2020", 2020, "No"),
    (30, 3, "Amex", "Credit", "3000000000000030", "09/2023", "321", "YES", 1, "$9000", "09/2002", 2010, "No"),
]

TXNS = [
    # id, date, client, card, amount, use_chip, merchant, city, state, zip, mcc, errors
    (101, T(2019, 6, 30, 23, 59), 1, 10, "$100.00", "Swipe Transaction", 7, "Springfield", "IL", 62701.0, 5411, None),
    (102, T(2019, 7, 1, 0, 0), 1, 10, "$-20.00", "Swipe Transaction", 7, "Springfield", "IL", 62701.0, 5411, None),
    (103, T(2019, 7, 15, 12, 0), 2, 20, "$300.00", "Online Transaction", 8, "ONLINE", None, None, 5651,
     "Bad PIN,Insufficient Balance"),
    (104, T(2019, 9, 1, 8, 30), 2, 21, "$-50.00", "Online Transaction", 8, "ONLINE", None, None, 5651, None),
    (105, T(2019, 10, 31, 18, 0), 3, 30, "$80.00", "Chip Transaction", 9, "Shelbyville", "IL", 62565.0, 5812, None),
    (106, T(2019, 10, 5, 9, 0), 2, 20, "$10.01", "Chip Transaction", 9, "Shelbyville", "IL", 62565.0, 3722, None),
]

LABELS = [(101, "No"), (103, "Yes"), (104, "Yes"), (105, "No"), (999, "Yes")]

MCC = [(5411, "Grocery stores"), (5651, "Family clothing"), (5812, "Restaurants, \"fine\" dining"),
       (3722, "Airline")]


def write_feeds(spark, folder: str, **overrides) -> str:
    """Write the five raw feeds as Parquet tables under ``folder``."""
    tables = {"card_transactions": (TXNS, RAW_TRANSACTIONS), "cardholders": (USERS, RAW_USERS),
              "payment_cards": (CARDS, RAW_CARDS), "merchant_codes": (MCC, RAW_MCC),
              "fraud_labels": (LABELS, RAW_LABELS)}
    for name, (rows, schema) in tables.items():
        rows = overrides.get(name, rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
