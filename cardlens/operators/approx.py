"""Approximate aggregates for trends at scale.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``),
which stay exact while a group holds few distinct values and have a relative
standard error of about 0.8% at the default precision.  Quantiles use
Spark's mergeable quantile summaries (``percentile_approx``), which return
values that occur in the data.  Both aggregate partially before the shuffle,
so a hot group costs one sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.bands import mcc_group
from cardlens.functions.parsing import money
from cardlens.session import work_root

HLL_LG_K = 14
QUANTILE_ACCURACY = 100_000
# Of sketches that can be intersected: exact up to 16,384 customers a month.
THETA_LG_K = 14


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_active_customers_by_month(raw_transactions: DataFrame) -> DataFrame:
    return (raw_transactions
            .groupBy(F.date_format(F.to_date("date"), "yyyy-MM").alias("year_month"))
            .agg(approx_distinct("client_id").alias("approx_customers")))


def approx_distinct_merchants_by_state(raw_transactions: DataFrame) -> DataFrame:
    return (raw_transactions.groupBy("merchant_state")
            .agg(approx_distinct("merchant_id").alias("approx_merchants")))


def approx_amount_quantiles_by_mcc_group(raw_transactions: DataFrame,
                                         mcc: DataFrame) -> DataFrame:
    # The lookup of merchant codes is bounded by the four-digit code space.
    groups = mcc.select("mcc_code", mcc_group(F.col("mcc_code")).alias("mcc_group"))
    rows = (raw_transactions.select(F.col("mcc").alias("mcc_code"),
                                    money(F.col("amount")).alias("amount"))
            .join(groups, "mcc_code", "left"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = rows.groupBy("mcc_group").agg(F.count(F.lit(1)).alias("txn_count"), q.alias("_q"))
    return g.select("mcc_group", "txn_count",
                    F.col("_q")[0].cast("decimal(12,2)").alias("p50_amount"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90_amount"),
                    F.col("_q")[2].cast("decimal(12,2)").alias("p99_amount"))


def decile_cut_fractions(n: int, buckets: int = 10) -> list[tuple[int, float]]:
    """For each bucket present, the ascending quantile fraction of its lowest
    member when n rows are cut into buckets as NTILE does (descending order)."""
    q, m = divmod(n, buckets)
    out = []
    last = 0
    for d in range(1, min(buckets, n) + 1):
        last += q + 1 if d <= m else q
        ascending_rank = n - last + 1
        out.append((d, (ascending_rank - 0.5) / n))
    return out


def approx_value_decile_bounds(per_customer_totals: DataFrame) -> DataFrame:
    """Lower total-value bound of each value decile from a quantile sketch.

    Only the customer count is brought to the driver (one number); the
    bounds come from one mergeable quantile summary over all customers, so
    no global sort of customers is needed.
    """
    spark = per_customer_totals.sparkSession
    # Materialise the per-customer totals once: the count and the sketch
    # then read them instead of aggregating the fact twice.
    work_root(spark)
    per_customer_totals = per_customer_totals.checkpoint(eager=True)
    n = per_customer_totals.count()
    if n == 0:
        return spark.createDataFrame([], "value_decile bigint, lower_bound decimal(22,2)")
    cuts = decile_cut_fractions(n)
    fractions = [f for _, f in cuts]
    g = per_customer_totals.agg(
        F.percentile_approx("total_value", fractions, QUANTILE_ACCURACY).alias("_q"))
    rows = F.array(*[F.struct(F.lit(d).cast("long").alias("value_decile"),
                              F.col("_q")[i].cast("decimal(22,2)").alias("lower_bound"))
                     for i, (d, _) in enumerate(cuts)])
    return g.select(F.inline(rows))


def monthly_customer_sketches(raw_transactions: DataFrame) -> DataFrame:
    """One sketch per month of the customers active in it, to be stored and compared later."""
    return (raw_transactions.groupBy(F.date_format(F.to_date("date"), "yyyy-MM").alias("year_month"))
            .agg(F.theta_sketch_agg("client_id", THETA_LG_K).alias("customers")))


def customers_kept_between_months(sketches: DataFrame) -> DataFrame:
    """Customers of each month, and how many of them are active in each later one.

    Reads the monthly sketches alone: there is one per calendar month, so all pairs
    of them are few.
    """
    before = sketches.select(F.col("year_month").alias("from_month"), F.col("customers").alias("then"))
    later = sketches.select(F.col("year_month").alias("to_month"), F.col("customers").alias("now"))
    return before.join(later, F.col("from_month") < F.col("to_month")).select(
        "from_month", "to_month", F.theta_sketch_estimate("then").cast("double").alias("from_customers"),
        F.theta_sketch_estimate(F.theta_intersection("then", "now")).cast("double").alias("kept_customers"))
