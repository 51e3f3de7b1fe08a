"""The nine base measures, evaluated at any grain under any filter.

All requested measures share one aggregation: the additive parts (sums and
counts) are computed once per group, with partial aggregation before the
shuffle, and ratios are projected afterwards from the group's own parts, so
a ratio is never averaged upward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.parsing import ratio
from cardlens.operators.fact import DIMENSION_ATTRIBUTES, attribute_owner, star_join

BASE_MEASURES = ("total_value", "txn_count", "avg_txn_value", "active_customers",
                 "txns_per_customer", "labelled_txns", "fraud_txns", "fraud_rate",
                 "fraud_exposure")

# Additive parts and what each measure needs of them.
_PARTS = {
    "total_value": lambda: F.sum("amount"),
    "txn_count": lambda: F.count(F.lit(1)),
    "active_customers": lambda: F.count_distinct("client_id"),
    "labelled_txns": lambda: F.count("is_fraud"),
    "fraud_txns": lambda: F.count_if(F.col("is_fraud")),
    "fraud_exposure": lambda: F.sum(F.when(F.col("is_fraud"), F.col("amount"))),
}
_NEEDS = {
    "total_value": ("total_value",),
    "txn_count": ("txn_count",),
    "avg_txn_value": ("total_value", "txn_count"),
    "active_customers": ("active_customers",),
    "txns_per_customer": ("txn_count", "active_customers"),
    "labelled_txns": ("labelled_txns",),
    "fraud_txns": ("fraud_txns",),
    "fraud_rate": ("fraud_txns", "labelled_txns"),
    "fraud_exposure": ("fraud_exposure",),
}
_DERIVED = {
    "avg_txn_value": lambda: ratio(F.col("total_value"), F.col("txn_count")),
    "txns_per_customer": lambda: ratio(F.col("txn_count"), F.col("active_customers")),
    "fraud_rate": lambda: ratio(F.col("fraud_txns"), F.col("labelled_txns")),
}


# Re-aggregation of the same parts from rows already summed per key (see
# ``preaggregated_rows``): sums of sums, with the distinct customer count
# taken over the per-key rows, which still carry client_id.
_REPARTS = {
    "total_value": lambda: F.sum("_p_total_value").cast("decimal(22,2)"),
    "txn_count": lambda: F.sum("_p_txn_count"),
    "active_customers": lambda: F.count_distinct("client_id"),
    "labelled_txns": lambda: F.sum("_p_labelled_txns"),
    "fraud_txns": lambda: F.sum("_p_fraud_txns"),
    "fraud_exposure": lambda: F.sum("_p_fraud_exposure").cast("decimal(22,2)"),
}
_ADDITIVE = ("total_value", "txn_count", "labelled_txns", "fraud_txns", "fraud_exposure")


def measure_parts(names, preaggregated: bool = False) -> list[Column]:
    parts = []
    for name in names:
        for part in _NEEDS[name]:
            if part not in parts:
                parts.append(part)
    source = _REPARTS if preaggregated else _PARTS
    return [source[p]().alias(p) for p in parts]


def preaggregated_rows(fact: DataFrame, dims: dict[str, DataFrame], attributes,
                       fact_columns=()) -> DataFrame:
    """Fact rows summed per dimension key (and client_id), then enriched.

    Reports slicing by dimension attributes first collapse the fact to one
    row per (join key, client_id, listed fact columns): a partial
    aggregation before the shuffle, so the join and the final grouping see
    one row per key instead of one per transaction, and a customer holding
    a large share of all rows is reduced on the map side.  Aggregate the
    result with ``preaggregated=True``.
    """
    keys = []
    for attr in attributes:
        key = _key_of(attr)
        if key not in keys:
            keys.append(key)
    for c in [*fact_columns, "client_id"]:
        if c not in keys:
            keys.append(c)
    parts = fact.groupBy(*keys).agg(*[_PARTS[p]().alias(f"_p_{p}") for p in _ADDITIVE])
    return star_join(parts, dims, list(attributes))


def _key_of(attribute: str) -> str:
    return DIMENSION_ATTRIBUTES[attribute_owner(attribute)][0]


def measure_projection(names) -> list[Column]:
    return [(_DERIVED[n]() if n in _DERIVED else F.col(n)).alias(n) for n in names]


def aggregate_measures(rows: DataFrame, by=(), names=BASE_MEASURES,
                       preaggregated: bool = False) -> DataFrame:
    """Measures over enriched rows, grouped by ``by`` (global if empty).

    With ``preaggregated`` the rows come from ``preaggregated_rows``.
    """
    names = list(names)
    unknown = [n for n in names if n not in _NEEDS]
    if unknown:
        raise ValueError(f"unknown measure(s): {unknown}")
    by = list(by)
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return (grouped.agg(*measure_parts(names, preaggregated))
            .select(*by, *measure_projection(names)))


def measures(fact: DataFrame, dims: dict[str, DataFrame], by=(), where: Column | None = None,
             names=BASE_MEASURES, where_attributes=()) -> DataFrame:
    """Measures by dimension attributes and/or fact columns.

    ``by`` may name fact columns (channel, merchant_state, ...) or dimension
    attributes (age_band, mcc_group, year_month, ...); only the dimensions
    that own a named attribute are joined.  ``where`` filters the enriched
    rows; list the dimension attributes it refers to in ``where_attributes``.
    A filter or grouping on ``is_fraud`` itself is refused: the fraud
    measures carry their own filter on it.
    """
    by = list(by)
    if "is_fraud" in by or "is_fraud" in where_attributes:
        raise ValueError("is_fraud cannot be a grouping or filter attribute")
    where_dims = [a for a in where_attributes
                  if a not in fact.columns and a in _all_attributes()]
    if where is not None and not where_dims:
        # The filter reads fact columns only: apply it before anything else.
        fact, where = fact.where(where), None
    dim_attrs = list(dict.fromkeys(a for a in [*by, *where_dims]
                                   if a not in fact.columns and a in _all_attributes()))
    if where is None and dim_attrs:
        fact_by = [c for c in by if c in fact.columns]
        rows = preaggregated_rows(fact, dims, dim_attrs, fact_by)
        return aggregate_measures(rows, by, names, preaggregated=True)
    rows = star_join(fact, dims, dim_attrs) if dim_attrs else fact
    if where is not None:
        rows = rows.where(where)
    return aggregate_measures(rows, by, names)


def _all_attributes():
    return {a for _, attrs in DIMENSION_ATTRIBUTES.values() for a in attrs}
