"""Personal and card-security fields reach no output: not staged, not
written by the build, and not shown by the profiles."""

import os

from cardlens.operators import profiling
from cardlens.plans.model import StarModel
from cardlens.schemas import SENSITIVE_COLUMNS


def test_profile_hides_sensitive_values(spark, data_root):
    m = StarModel(spark, os.path.join(data_root, "sf0.001"))
    raw = {t: m.raw(t) for t in ("cardholders", "payment_cards")}
    rows = profiling.profile_tables(raw).collect()
    shown = {r.column_name for r in rows if r.min_value is not None or r.max_value is not None}
    assert not shown & set(SENSITIVE_COLUMNS)
    profiled = {r.column_name for r in rows}
    assert {"card_number", "cvv", "address"} <= profiled
    values = {v for t, df in raw.items() for c in ("card_number", "cvv", "address")
              if c in df.columns for v in [r[0] for r in df.select(c).limit(50).collect()]}
    ranges = {v for r in rows for v in (r.min_value, r.max_value) if v is not None}
    assert not values & ranges


def test_staged_and_dimension_tables_carry_no_sensitive_column(spark, data_root):
    m = StarModel(spark, os.path.join(data_root, "sf0.001"))
    for df in (m.transactions, m.users, m.cards, m.dim_customer, m.dim_card, m.fact):
        assert not set(df.columns) & set(SENSITIVE_COLUMNS)
