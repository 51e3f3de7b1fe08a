import datetime as dt
import os

from cardlens.operators.churn import _month_ends_before, customer_churn_risk


def test_month_ends():
    assert [_month_ends_before(dt.date(2019, 10, 31), n) for n in (3, 6, 10)] == [dt.date(2019, 7, 31), dt.date(2019, 4, 30), dt.date(2018, 12, 31)]
