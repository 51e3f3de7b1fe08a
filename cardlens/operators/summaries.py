"""Summary tables: per-customer value and per-month trend.

The per-customer aggregation is partially aggregated before the shuffle, so
a customer holding a large share of all rows sends one row per map task.
Value deciles need a global order of all customers; that order is computed
by a range-partitioned sort with partition offsets (see
``cardlens.functions.ranking``), never on a single partition.  The monthly
frames run over one row per month, a set bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.parsing import ratio, rounded_ratio
from cardlens.functions.ranking import global_row_number, ntile_of
from cardlens.functions.selection import rows_at_ranks
from cardlens.operators.dimensions import SNAPSHOT

DECILES = 10


def _grand_total(totals: DataFrame, column: str, alias: str) -> DataFrame:
    """One-row frame holding the sum of ``column``; safe to broadcast."""
    return totals.agg(F.sum(column).alias(alias))


def customer_totals(fact: DataFrame) -> DataFrame:
    """What ``customer_value`` needs of each customer's transactions."""
    return (fact.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("total_value"),
                 F.count("amount").alias("_amounts"),
                 F.max("date_key").alias("last_txn_date")))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """What ``monthly_trend`` needs of each month's transactions."""
    return (fact.groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month"))
            .agg(F.sum("amount").alias("monthly_value"),
                 F.count(F.lit(1)).alias("monthly_txns")))


def added_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Totals of two sets of transactions as those of both: dates by the latest, the rest by sum."""
    key, *values = new.columns
    both = stored.unionByName(new).groupBy(key).agg(
        *((F.max if c == "last_txn_date" else F.sum)(c).alias(c) for c in values))
    return both.select(key, *(F.col(c).cast(new.schema[c].dataType) for c in values))


def customer_value(fact: DataFrame, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    return ranked_customers(customer_totals(fact), snapshot)


def ranked_customers(totals: DataFrame, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """``customer_value`` from the totals of each customer."""
    ranked = global_row_number(
        totals,
        [F.col("total_value").desc_nulls_last(), F.col("client_id").asc()],
        rank_col="_rank", count_col="_customers")
    # The grand total is read from the checkpointed ranking, not recomputed.
    grand = F.broadcast(_grand_total(ranked, "total_value", "_grand"))
    return (ranked.crossJoin(grand)
            .select(
                "client_id",
                "txn_count",
                "total_value",
                rounded_ratio(F.col("total_value"), F.col("_amounts"), 2)
                .alias("avg_txn_value"),
                "last_txn_date",
                F.datediff(F.lit(snapshot), F.col("last_txn_date")).cast("long")
                .alias("recency_days"),
                ntile_of(F.col("_rank"), F.col("_customers"), DECILES).alias("value_decile"),
                rounded_ratio(F.col("total_value"), F.col("_grand"), 3, factor=100)
                .alias("pct_of_total_value")))


def customer_value_of_totals(totals: DataFrame, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """``customer_value`` from stored totals per customer, without sorting the customers.

    ``totals`` holds ``client_id``, ``txn_count``, ``total_value`` and
    ``last_txn_date``. The last customer of each decile is found by counting; the
    others are compared with these nine.
    """
    keyed = totals.withColumn("_down", -(F.col("total_value") * 100).cast("long"))
    whole = totals.agg(F.count("*").alias("customers"), F.sum("total_value").alias("value")).first()
    size, larger = divmod(whole.customers, DECILES)
    last = sorted({i * size + min(i, larger) for i in range(1, DECILES)} - {0})
    lasts = [F.struct(*(F.lit(v).cast("long") for v in row)) for row in rows_at_ranks(keyed, ["_down", "client_id"], last)]
    own = F.struct("_down", "client_id")
    decile = sum(((own > cut).cast("long") for cut in lasts), F.lit(1).cast("long"))
    return keyed.select(
        "client_id", "txn_count", "total_value",
        rounded_ratio(F.col("total_value"), F.col("txn_count"), 2).alias("avg_txn_value"),
        "last_txn_date", F.datediff(F.lit(snapshot), F.col("last_txn_date")).cast("long").alias("recency_days"),
        decile.alias("value_decile"),
        rounded_ratio(F.col("total_value"), F.lit(whole.value), 3, factor=100).alias("pct_of_total_value"))


def monthly_trend(fact: DataFrame) -> DataFrame:
    return trend_of_months(monthly_totals(fact))


def trend_of_months(monthly: DataFrame) -> DataFrame:
    """``monthly_trend`` from the totals of each month."""
    # One row per month present: bounded by the calendar, so a global frame
    # over it is cheap at any data volume.
    order = Window.orderBy(F.col("year_month").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = order.rowsBetween(-2, Window.currentRow)
    return monthly.select(
        "year_month",
        "monthly_value",
        "monthly_txns",
        F.sum("monthly_value").over(running).cast("decimal(22,2)").alias("running_value"),
        rounded_ratio(F.sum("monthly_value").over(last3),
                      F.count("monthly_value").over(last3), 2).alias("moving_avg_3m"))


def top_decile_share(customers: DataFrame) -> DataFrame:
    """Percent of value from decile 1, summed from the rounded customer shares."""
    pct = F.col("pct_of_total_value").cast("decimal(18,3)")
    return (customers.where(F.col("value_decile") == 1)
            .agg(F.round(F.sum(pct), 1).cast("double").alias("top_decile_pct")))


def top_decile_value_ratio(customers: DataFrame, customer_dim: DataFrame | None = None,
                           where=None) -> DataFrame:
    """Value of decile 1 over all customer value, as an unrounded fraction.

    Only customer attributes can filter it (``where`` over ``customer_dim``
    columns); deciles are those of all customers and are never re-ranked.
    """
    if where is not None:
        chosen = customer_dim.where(where).select("client_id")
        customers = customers.join(chosen, "client_id", "left_semi")
    return customers.agg(
        ratio(F.sum(F.when(F.col("value_decile") == 1, F.col("total_value"))),
              F.sum("total_value")).alias("top_decile_value_ratio"))


def value_concentration(customers: DataFrame) -> DataFrame:
    per_decile = (customers.groupBy("value_decile")
                  .agg(F.count(F.lit(1)).alias("customers"),
                       F.sum("total_value").cast("decimal(22,2)").alias("total_value"),
                       F.sum("txn_count").alias("txn_count")))
    # At most ten rows: the window over all of them is bounded.
    everything = Window.partitionBy()
    return per_decile.select(
        "value_decile", "customers", "total_value", "txn_count",
        ratio(F.col("total_value"), F.sum("total_value").over(everything))
        .alias("value_share"))


def yearly_deciles(fact: DataFrame) -> DataFrame:
    """(year, client_id, total_value, value_decile): customers ranked within
    each calendar year of activity, ties by client_id, cut as NTILE(10).

    One global distributed ranking over (year, value, client) is shifted by
    the number of customers in earlier years; the per-year counts form a
    table with one row per year.
    """
    per_year = (fact.where(F.col("client_id").isNotNull())
                .groupBy(F.year("date_key").cast("long").alias("year"), "client_id")
                .agg(F.sum("amount").alias("total_value")))
    ranked = global_row_number(
        per_year, [F.col("year").asc_nulls_last(), F.col("total_value").desc_nulls_last(),
                   F.col("client_id").asc()], rank_col="_rank", count_col="_all")
    # One row per year: bounded by the calendar span.
    counts = ranked.groupBy("year").agg(F.count(F.lit(1)).alias("_in_year"))
    earlier = Window.orderBy(F.col("year").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(F.col("year").alias("_year"), "_in_year",
                           F.coalesce(F.sum("_in_year").over(earlier), F.lit(0)).alias("_start"))
    within = ranked.join(F.broadcast(starts), F.col("year").eqNullSafe(F.col("_year")))
    rank_in_year = F.col("_rank") - F.col("_start")
    return within.select("year", "client_id", "total_value",
                         ntile_of(rank_in_year, F.col("_in_year"), DECILES)
                         .alias("value_decile"))


def decile_migration(fact: DataFrame) -> DataFrame:
    """Customers moving between value deciles from each year to the next.

    For every year Y with activity in Y + 1: one row per (from_decile,
    to_decile) with the customers making that move; from_decile NULL means
    new in Y + 1, to_decile NULL means no activity in Y + 1.
    """
    deciles = yearly_deciles(fact).where(F.col("year").isNotNull())
    by_year = Window.partitionBy("client_id").orderBy("year")
    decile = F.col("value_decile")
    after = F.when(F.lead("year").over(by_year) == F.col("year") + 1, F.lead("value_decile").over(by_year))
    is_new = ~F.lag("year").over(by_year).eqNullSafe(F.col("year") - 1)
    move = "array<struct<year:bigint,from_decile:bigint,to_decile:bigint>>"
    moves = F.concat(F.array(F.struct("year", decile, after)).cast(move),
                     F.when(is_new, F.array(F.struct(F.col("year") - 1, F.lit(None), decile)).cast(move))
                     .otherwise(F.array().cast(move)))
    counted = (deciles.withColumn("_moves", moves).select(F.inline("_moves"))
               .groupBy("year", "from_decile", "to_decile").agg(F.count(F.lit(1)).alias("customers")))
    # A bounded number of years and moves; only pairs of active years count.
    active = F.collect_set(F.when(F.col("from_decile").isNotNull(), F.col("year"))).over(Window.partitionBy())
    return (counted.withColumn("_active", active)
            .where(F.array_contains("_active", F.col("year")) & F.array_contains("_active", F.col("year") + 1))
            .select("year", "from_decile", "to_decile", "customers"))
