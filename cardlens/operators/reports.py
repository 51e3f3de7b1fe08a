"""Report queries behind the three business questions.

1. Which customer segments generate the most value?  (segment_value, rollup,
   drill-through, value concentration, retention list)
2. Where is labelled fraud concentrated?  (by channel, merchant group, card,
   age band, month)
3. Where do value and fraud exposure overlap?  (value_risk_overlap,
   online_value_at_risk)

Fraud rates always divide by labelled rows only.  Shares of a total are
taken with a window over the aggregated groups; every grouping here has a
bounded number of groups (bands, channels, merchant groups, months), so that
window never sees more than a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.parsing import ratio
from cardlens.functions.ranking import global_row_number, ntile_of
from cardlens.operators.measures import (aggregate_measures, measure_parts,
                                         measure_projection, preaggregated_rows)
from cardlens.operators.summaries import DECILES


FRAUD_MEASURES = ("txn_count", "labelled_txns", "fraud_txns", "fraud_rate",
                  "fraud_exposure")
KPI_MEASURES = ("total_value", "avg_txn_value", "txns_per_customer", "fraud_rate", "fraud_exposure")
VALUE_MEASURES = ("total_value", "txn_count", "active_customers", "txns_per_customer")
BANDS = ("age_band", "income_band", "credit_band")


def all_groups():
    """A frame over every aggregated group (a bounded, small set here)."""
    return Window.partitionBy()


def share_of_all(column: str) -> Column:
    """The group's value over the sum across all groups (NULL if that is 0)."""
    return ratio(F.col(column), F.sum(column).over(all_groups()))


def fraud_by_channel(fact: DataFrame) -> DataFrame:
    g = aggregate_measures(fact, ["channel"], FRAUD_MEASURES)
    return g.select("channel", *FRAUD_MEASURES,
                    share_of_all("fraud_exposure").alias("exposure_share"),
                    share_of_all("txn_count").alias("volume_share"))


def fraud_by_mcc_group(fact: DataFrame, dims) -> DataFrame:
    rows = preaggregated_rows(fact, dims, ["mcc_group"])
    g = aggregate_measures(rows, ["mcc_group"], ("total_value", *FRAUD_MEASURES), True)
    portfolio_rate = ratio(F.sum("fraud_txns").over(all_groups()),
                           F.sum("labelled_txns").over(all_groups()))
    return g.select("mcc_group", "total_value", *FRAUD_MEASURES,
                    F.try_divide(F.col("fraud_rate"), portfolio_rate).alias("rate_multiple"))


def fraud_by_card(fact: DataFrame, dims) -> DataFrame:
    rows = preaggregated_rows(fact, dims, ["card_brand", "card_type"])
    g = (rows.groupingSets([["card_brand", "card_type"], ["card_brand"], ["card_type"]],
                           "card_brand", "card_type")
         .agg(*measure_parts(FRAUD_MEASURES, preaggregated=True),
              F.grouping("card_brand").alias("_gb"), F.grouping("card_type").alias("_gt")))
    grouped_by = (F.when((F.col("_gb") == 0) & (F.col("_gt") == 0), "card_brand,card_type")
                  .when(F.col("_gb") == 0, "card_brand").otherwise("card_type"))
    return g.select(grouped_by.alias("grouped_by"), "card_brand", "card_type",
                    *measure_projection(FRAUD_MEASURES))


def fraud_by_age_band(fact: DataFrame, dims) -> DataFrame:
    rows = preaggregated_rows(fact, dims, ["age_band"])
    g = aggregate_measures(rows, ["age_band"], FRAUD_MEASURES, preaggregated=True)
    return g.select("age_band", *FRAUD_MEASURES,
                    share_of_all("fraud_exposure").alias("exposure_share"))


def monthly_fraud_trend(fact: DataFrame) -> DataFrame:
    rows = fact.withColumn("year_month", F.date_format("date_key", "yyyy-MM"))
    g = aggregate_measures(rows, ["year_month"], FRAUD_MEASURES)
    return g.select("year_month", *FRAUD_MEASURES,
                    share_of_all("fraud_exposure").alias("exposure_share"))


def segment_value(fact: DataFrame, dims, by=BANDS) -> DataFrame:
    """Value, volume, activity and share of value per segment; by default the
    three customer bands crossed, or any subset of them alone."""
    by = list(by)
    rows = preaggregated_rows(fact, dims, by)
    g = aggregate_measures(rows, by, VALUE_MEASURES, preaggregated=True)
    return g.select(*by, *VALUE_MEASURES,
                    share_of_all("total_value").alias("value_share"))


def segment_value_rollup(fact: DataFrame, dims) -> DataFrame:
    """segment_value at all eight subsets of the three bands (a cube).

    The distinct customer count is recomputed at each grain, never summed.
    """
    rows = preaggregated_rows(fact, dims, BANDS)
    flags = [F.grouping(b).alias(f"_g_{b}") for b in BANDS]
    g = rows.cube(*BANDS).agg(*measure_parts(VALUE_MEASURES, preaggregated=True), *flags)
    names = [F.when(F.col(f"_g_{b}") == 0, F.lit(b)) for b in BANDS]
    grouped_by = F.concat_ws(",", *names)
    grand = F.sum(F.when(grouped_by == "", F.col("total_value"))).over(all_groups())
    return g.select(grouped_by.alias("grouped_by"), *BANDS,
                    *measure_projection(VALUE_MEASURES),
                    ratio(F.col("total_value"), grand).alias("value_share"))


def segment_drillthrough(customers: DataFrame, customer_dim: DataFrame,
                         age_band: str = "45-54") -> DataFrame:
    seg = customer_dim.where(F.col("age_band") == age_band).select(
        "client_id", "age_band", "income_band", "credit_band", "gender")
    return seg.join(customers, "client_id").select(
        "client_id", "age_band", "income_band", "credit_band", "gender", "txn_count",
        "total_value", "avg_txn_value", "last_txn_date", "recency_days", "value_decile",
        "pct_of_total_value")


def value_risk_overlap(fact: DataFrame, dims, by=("age_band", "income_band")) -> DataFrame:
    """Each segment's value share beside its fraud rate and exposure share,
    ranked on both; no threshold decides what counts as high."""
    by = list(by)
    rows = preaggregated_rows(fact, dims, by)
    g = aggregate_measures(rows, by, ("total_value", "fraud_rate", "fraud_exposure"),
                           preaggregated=True)
    by_value = Window.orderBy(F.col("total_value").desc_nulls_last())
    by_exposure = Window.orderBy(F.col("fraud_exposure").desc_nulls_last())
    return g.select(
        *by, "total_value",
        share_of_all("total_value").alias("value_share"),
        "fraud_rate", "fraud_exposure",
        share_of_all("fraud_exposure").alias("exposure_share"),
        F.rank().over(by_value).cast("long").alias("value_rank"),
        F.when(F.col("fraud_exposure").isNotNull(), F.rank().over(by_exposure))
        .cast("long").alias("exposure_rank"))


def retention_target_list(customers: DataFrame, customer_dim: DataFrame) -> DataFrame:
    top = customers.where(F.col("value_decile") == 1).select(
        "client_id", "txn_count", "total_value", "recency_days", "pct_of_total_value")
    return top.join(customer_dim.select("client_id", *BANDS), "client_id", "left")


def online_value_at_risk(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Value per decile beside what online step-up checks would touch.

    The fact is reduced to one row per customer before the join, so the join
    to customer_value is one-to-one and a very active customer costs no more
    than any other.
    """
    online = F.col("channel") == "Online"
    per_customer = (fact.groupBy("client_id")
                    .agg(F.sum("amount").alias("_value"),
                         F.sum(F.when(online, F.col("amount"))).alias("_online_value"),
                         F.count_if(online).alias("_online_txns"),
                         F.sum(F.when(online & F.col("is_fraud"), F.col("amount")))
                         .alias("_online_fraud")))
    joined = per_customer.join(customers.select("client_id", "value_decile"), "client_id")
    g = (joined.groupBy("value_decile")
         .agg(F.sum("_value").cast("decimal(22,2)").alias("total_value"),
              F.coalesce(F.sum("_online_value"), F.lit(0)).cast("decimal(22,2)")
              .alias("online_value"),
              F.sum("_online_txns").alias("online_txns"),
              F.sum("_online_fraud").cast("decimal(22,2)").alias("online_fraud_exposure")))
    return g.select("value_decile", "total_value", "online_value", "online_txns",
                    ratio(F.col("online_value"), F.col("total_value"))
                    .alias("online_value_share"),
                    "online_fraud_exposure")


def portfolio_kpis(fact: DataFrame) -> DataFrame:
    """The six headline KPIs in one row.

    The fact is read once and summed per customer; all six come from these sums.
    Rows without a customer count in the totals, but not among the customers.
    """
    per_customer = fact.groupBy("client_id").agg(*measure_parts(KPI_MEASURES))
    ranked = global_row_number(
        per_customer.drop("active_customers"),
        [F.col("client_id").isNull(), F.col("total_value").desc_nulls_last(), F.col("client_id")], "_rank", "_rows")
    # One row, read from the checkpointed ranking.
    known = ranked.agg(F.count("client_id").alias("_customers"))
    in_top = ntile_of(F.col("_rank"), F.col("_customers"), DECILES) == 1
    value = F.when(F.col("client_id").isNotNull(), F.col("total_value"))
    return (ranked.crossJoin(F.broadcast(known))
            .agg(*(F.sum(c).alias(c) for c in ("txn_count", "labelled_txns", "fraud_txns")),
                 *(F.sum(c).cast("decimal(22,2)").alias(c) for c in ("total_value", "fraud_exposure")),
                 F.count("client_id").alias("active_customers"),
                 ratio(F.sum(F.when(in_top, value)), F.sum(value)).alias("top_decile_value_ratio"))
            .select(*measure_projection(KPI_MEASURES), "top_decile_value_ratio"))


# Card-age bands on account tenure in years: (upper bound exclusive, label).
TENURE_BANDS = [(1, "under 1 year"), (3, "1-3 years"), (5, "3-5 years"), (10, "5-10 years")]
TENURE_OTHER = "10 years or more"


def tenure_band(years: Column) -> Column:
    expr = None
    for bound, label in TENURE_BANDS:
        cond = years < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(years.isNull(), F.lit(None)).otherwise(expr.otherwise(TENURE_OTHER))


def fraud_by_card_tenure(fact: DataFrame, card_dim: DataFrame) -> DataFrame:
    """Question 2 by card age and chip: fraud rate and exposure per account
    tenure band and chip flag.  Cards missing from the card table, or with
    no opening date, fall in the NULL band."""
    cards = card_dim.select("card_id", tenure_band(F.col("account_tenure_years"))
                            .alias("tenure_band"), "has_chip")
    per_card = fact.groupBy("card_id").agg(*[
        F.count(F.lit(1)).alias("_p_txn_count"), F.count("is_fraud").alias("_p_labelled_txns"),
        F.count_if(F.col("is_fraud")).alias("_p_fraud_txns"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("_p_fraud_exposure")])
    rows = per_card.join(cards, "card_id", "left")
    g = aggregate_measures(rows, ["tenure_band", "has_chip"], FRAUD_MEASURES, preaggregated=True)
    return g.select("tenure_band", "has_chip", *FRAUD_MEASURES,
                    share_of_all("fraud_exposure").alias("exposure_share"))


# Recency bands on days since the last transaction at the snapshot.
RECENCY_BANDS = [(31, "0-30 days"), (91, "31-90 days"), (366, "91-365 days")]
RECENCY_OTHER = "over 365 days"


def customer_recency_segments(customers: DataFrame) -> DataFrame:
    """Retention view: active customers per recency band with their value,
    share of all value and how many of them sit in the top value decile."""
    expr = None
    for bound, label in RECENCY_BANDS:
        cond = F.col("recency_days") < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    band = expr.otherwise(RECENCY_OTHER)
    g = (customers.groupBy(band.alias("recency_band"))
         .agg(F.count(F.lit(1)).alias("customers"),
              F.sum("total_value").cast("decimal(22,2)").alias("total_value"),
              F.sum("txn_count").alias("txn_count"),
              F.count_if(F.col("value_decile") == 1).alias("top_decile_customers")))
    return g.select("recency_band", "customers", "total_value", "txn_count",
                    share_of_all("total_value").alias("value_share"), "top_decile_customers")


def fraud_by_error_category(fact: DataFrame) -> DataFrame:
    """Question 2 by processing error: fraud figures of the rows carrying each
    single error (split from the comma-joined list, a row counting once per
    distinct error) beside the error-free rows, which form the NULL group."""
    errors = F.array_distinct(F.split(F.col("error_category"), ",", -1))
    rows = fact.select(F.explode_outer(errors).alias("error"), "amount", "is_fraud")
    g = aggregate_measures(rows, ["error"], FRAUD_MEASURES)
    return g.select("error", *FRAUD_MEASURES)


def refund_share_by_channel(transactions: DataFrame) -> DataFrame:
    """Refunds per channel and month beside gross spend: refunds are negative
    amounts and net off every value figure, so their share shows how much
    gross spend a channel gives back.  Over staged transactions, repeats
    counted; months are those of the transaction date."""
    amount = F.col("amount")
    rows = transactions.select(
        "channel", F.date_format(F.to_date("transaction_ts"), "yyyy-MM").alias("year_month"),
        amount)
    g = (rows.groupBy("channel", "year_month")
         .agg(F.count(F.lit(1)).alias("txn_count"),
              F.count_if(amount < 0).alias("refund_txns"),
              F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0))
              .cast("decimal(22,2)").alias("gross_value"),
              F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0))
              .cast("decimal(22,2)").alias("refund_value"),
              F.sum(amount).cast("decimal(22,2)").alias("net_value")))
    return g.select("channel", "year_month", "txn_count", "refund_txns", "gross_value",
                    "refund_value", "net_value",
                    ratio(-F.col("refund_value"), F.col("gross_value")).alias("refund_share"))
