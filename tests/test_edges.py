"""Band edges, merchant groups, the calendar and strict parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlens.functions import bands, parsing
from cardlens.operators import dimensions, staging


def _apply(spark, values, expr, dtype="long"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_age_edges_fall_in_upper_band(spark):
    got = _apply(spark, [17, 24, 25, 34, 35, 44, 45, 54, 55, 64, 65, None], bands.age_band)
    assert got == ["18-24", "18-24", "25-34", "25-34", "35-44", "35-44", "45-54", "45-54",
                   "55-64", "55-64", "65+", "65+"]


def test_income_and_credit_edges(spark):
    inc = _apply(spark, ["29999.99", "30000", "49999", "50000", "74999", "75000", "99999",
                         "100000", None],
                 lambda c: bands.income_band(c.cast("decimal(12,2)")), "string")
    assert inc == ["<$30K", "$30-50K", "$30-50K", "$50-75K", "$50-75K", "$75-100K", "$75-100K",
                   "$100K+", "$100K+"]
    cred = _apply(spark, [579, 580, 669, 670, 739, 740, 799, 800, None], bands.credit_band)
    assert cred == ["Poor (<580)", "Fair (580-669)", "Fair (580-669)", "Good (670-739)",
                    "Good (670-739)", "Very Good (740-799)", "Very Good (740-799)",
                    "Excellent (800+)", "Excellent (800+)"]


def test_mcc_group_overrides_and_ranges(spark):
    codes = [3722, 3723, 3771, 3775, 2999, 3000, 3999, 4000, 4799, 4800, 4999, 5000, 5499,
             5500, 5599, 5600, 5699, 5700, 5811, 5812, 5813, 5814, 5815, 5999, 6000, 6299,
             6300, 6999, 7000, 7299, 7300, 7999, 8000, 8999, 9000, None]
    got = dict(zip(codes, _apply(spark, codes, bands.mcc_group)))
    assert got[3722] == got[3771] == got[3775] == "Transport & Travel"
    assert got[3723] == got[3000] == got[3999] == "Industrial & Manufacturing"
    assert got[5811] == got[5815] == got[5700] == got[5999] == "Specialty Retail"
    assert got[5812] == got[5813] == got[5814] == "Dining"
    assert got[2999] == got[6300] == got[6999] == got[9000] == got[None] == "Other"
    assert got[4800] == got[4999] == "Utilities & Telecom"
    assert got[8999] == "Health & Professional"
    assert len(set(got.values())) == 13


def test_calendar_span(spark):
    cal = dimensions.dim_date(spark).orderBy("date_key").collect()
    assert len(cal) == 3591
    assert (cal[0].date_key, cal[0].day_name, cal[0].day_of_week) == (dt.date(2010, 1, 1), "Fri", 5)
    assert (cal[-1].date_key, cal[-1].day_name, cal[-1].day_of_week) == (dt.date(2019, 10, 31), "Thu", 4)
    assert cal[0].month_name == "Jan" and cal[0].year_month == "2010-01"
    assert [c.is_weekend for c in cal[:3]] == [False, True, True]


def test_money_is_exact_and_signed(spark):
    got = _apply(spark, ["$-77.00", "$59696", "$0.00", "$$12.5", None], parsing.money, "string")
    assert [str(v) if v is not None else None for v in got] == [
        "-77.00", "59696.00", "0.00", "12.50", None]


# Deliberately unreadable money texts, made up for the test.
@pytest.mark.parametrize("bad", ["$1,200", "12 dollars", "$"])
def test_unreadable_money_fails(spark, bad):
    with pytest.raises(Exception, match="unreadable money"):
        _apply(spark, [bad], parsing.money, "string")


def test_month_parsing(spark):
    got = _apply(spark, ["2/2020", "02/2020", "12/1999", None], parsing.month_start, "string")
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), dt.date(1999, 12, 1), None]
    with pytest.raises(Exception, match="unreadable month"):
        _apply(spark, ["13/2020"], parsing.month_start, "string")


def test_chip_and_label_flags(spark):
    chips = _apply(spark, ["YES", "NO", "yes", None], lambda c: parsing.exact_flag(c, "YES"),
                   "string")
    assert chips == [True, False, False, None]
    labels = _apply(spark, ["Yes", "No", "yes", "Unknown", None], parsing.label_flag, "string")
    assert labels == [True, False, False, False, False]


def test_staged_labels_keep_repeats(spark):
    raw = spark.createDataFrame([(1, "Yes"), (1, "Yes"), (2, None)],
                                "transaction_id long, label string")
    rows = sorted(tuple(r) for r in staging.stage_fraud_labels(raw).collect())
    assert rows == [(1, True), (1, True), (2, False)]


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([("1", "8"), ("-1", "8"), ("29", "200"), ("1", "0"), (None, "2")],
                               "n string, d string")
    got = [r[0] for r in df.select(parsing.rounded_ratio(F.col("n").cast("decimal(12,2)"),
                                                         F.col("d").cast("decimal(12,2)"), 2))
           .collect()]
    assert got == [0.13, -0.13, 0.15, None, None]
