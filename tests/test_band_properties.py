"""Band and group rules against a plain restatement, over many generated
values at once (one Spark job per property)."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlens.functions import bands


def first_match(value, rules, other):
    if value is None:
        return other
    for bound, label in rules:
        if value < bound:
            return label
    return other


def mcc_rule(code):
    if code is None:
        return bands.MCC_OTHER
    for codes, label in bands.MCC_GROUP_RULES:
        if isinstance(codes, list) and code in codes:
            return label
        if isinstance(codes, tuple) and codes[0] <= code <= codes[1]:
            return label
    return bands.MCC_OTHER


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=130)), min_size=1,
                max_size=300))
def test_age_bands(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "v long")
    got = [r[0] for r in df.select(bands.age_band(F.col("v"))).collect()]
    assert got == [first_match(a, bands.AGE_BANDS, bands.AGE_OTHER) for a in ages]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-1000, max_value=250000, places=2,
                                                 allow_nan=False, allow_infinity=False)),
                min_size=1, max_size=300))
def test_income_bands(spark, incomes):
    df = spark.createDataFrame([(i,) for i in incomes], "v decimal(12,2)")
    got = [r[0] for r in df.select(bands.income_band(F.col("v"))).collect()]
    assert got == [first_match(None if i is None else Decimal(i), bands.INCOME_BANDS,
                               bands.INCOME_OTHER) for i in incomes]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10000)), min_size=1,
                max_size=300))
def test_mcc_groups(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "v long")
    got = [r[0] for r in df.select(bands.mcc_group(F.col("v"))).collect()]
    assert got == [mcc_rule(c) for c in codes]
