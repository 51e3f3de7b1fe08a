"""Strict parsers for the text-typed raw fields.

Each parser returns NULL for NULL input and raises (stopping the job) for a
non-NULL value it cannot read, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw))
                  ).otherwise(parsed)


def money(raw: Column) -> Column:
    """'$' signs removed, then an exact signed decimal(12,2): '$-77.00' -> -77.00.

    Text that decimal(12,2) can't hold exactly, such as '$1.005', is unreadable.
    """
    plain = F.replace(raw, F.lit("$"), F.lit(""))
    parsed = plain.try_cast(MONEY)
    return _strict(raw, F.when(parsed == plain.try_cast("decimal(38,18)"), parsed), "money")


def month_start(raw: Column) -> Column:
    """'M/YYYY' or 'MM/YYYY' -> first day of that month; month 13 fails."""
    return _strict(raw, F.try_to_date(raw, "M/yyyy"), "month")


def exact_flag(raw: Column, true_text: str) -> Column:
    """True only for the exact text, false for any other text, NULL for NULL."""
    return raw == F.lit(true_text)


def label_flag(raw: Column) -> Column:
    """Fraud label: true exactly for 'Yes'; anything else, NULL included, false."""
    return raw.eqNullSafe(F.lit("Yes"))


def channel(use_chip: Column) -> Column:
    """'Chip Transaction' -> 'Chip'."""
    return F.replace(use_chip, F.lit(" Transaction"), F.lit(""))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded fraction as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int,
                  factor: int = 1) -> Column:
    """factor * numerator / denominator in exact decimal arithmetic, rounded
    half away from zero to ``scale`` places, returned as a double; NULL when
    the divisor is 0 or NULL.

    Both sides are cast to decimal(18,2) first, which leaves the quotient
    twenty decimal places, so the single rounding step is exact.
    """
    den = denominator.cast("decimal(18,2)")
    q = numerator.cast("decimal(18,2)") / den
    if factor != 1:
        q = q * F.lit(factor)
    return F.round(F.when(den != 0, q), scale).cast("double")
