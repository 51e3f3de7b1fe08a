"""Classification rules of the customer and merchant-category dimensions.

Every rule list is ordered, the first match wins and the last label is the
catch-all, so a NULL input takes the last label and an edge value falls in
the upper band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands on current_age: (upper bound exclusive, label), then the catch-all.
AGE_BANDS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
AGE_OTHER = "65+"

# Income bands on yearly income in dollars.
INCOME_BANDS = [(30000, "<$30K"), (50000, "$30-50K"), (75000, "$50-75K"),
                (100000, "$75-100K")]
INCOME_OTHER = "$100K+"

# Credit bands on credit score.
CREDIT_BANDS = [(580, "Poor (<580)"), (670, "Fair (580-669)"), (740, "Good (670-739)"),
                (800, "Very Good (740-799)")]
CREDIT_OTHER = "Excellent (800+)"

# Merchant category groups, in rule order: a list of codes or an inclusive
# (low, high) range, and the group it gives.
MCC_GROUP_RULES = [
    ([3722, 3771, 3775], "Transport & Travel"),
    ((3000, 3999), "Industrial & Manufacturing"),
    ((4000, 4799), "Transport & Travel"),
    ((4800, 4999), "Utilities & Telecom"),
    ((5000, 5499), "Retail & Grocery"),
    ((5500, 5599), "Automotive"),
    ((5600, 5699), "Clothing"),
    ([5812, 5813, 5814], "Dining"),
    ((5700, 5999), "Specialty Retail"),
    ((6000, 6299), "Financial Services"),
    ((7000, 7299), "Personal Services"),
    ((7300, 7999), "Business & Entertainment"),
    ((8000, 8999), "Health & Professional"),
]
MCC_OTHER = "Other"


def _upper_bound_bands(value: Column, bands, other: str) -> Column:
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def age_band(age: Column) -> Column:
    return _upper_bound_bands(age, AGE_BANDS, AGE_OTHER)


def income_band(income: Column) -> Column:
    return _upper_bound_bands(income, INCOME_BANDS, INCOME_OTHER)


def credit_band(score: Column) -> Column:
    return _upper_bound_bands(score, CREDIT_BANDS, CREDIT_OTHER)


def mcc_group(code: Column) -> Column:
    expr = None
    for codes, label in MCC_GROUP_RULES:
        if isinstance(codes, list):
            cond = code.isin(codes)
        else:
            cond = code.between(codes[0], codes[1])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(MCC_OTHER)
