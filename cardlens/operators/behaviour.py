"""Reports on how customers and cards behave over time.

Each report first reduces the rows per customer or card and month, so that a
customer holding a large share of all rows costs no more than any other. Where a
payment is compared with others of the same day, rows are grouped by customer or
card and day, which splits such a customer too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.dealing import tasks_for
from cardlens.functions.parsing import ratio
from cardlens.operators.fact import star_join

VALUE = "decimal(22,2)"


def _one_day() -> Column:
    return F.make_dt_interval(days=F.lit(1))


def _month_number(day: Column) -> Column:
    """Months since year 0, so that months can be counted."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_text(number: Column) -> Column:
    """A month number as 'YYYY-MM'."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Activity and value of each month's new customers in every month since.

    Months in which none of a cohort was active are included, up to the latest
    month of any row.
    """
    monthly = (fact.groupBy("client_id", _month_number(F.col("date_key")).alias("month"))
               .agg(F.sum("amount").alias("value")))
    first = F.min("month").over(Window.partitionBy("client_id"))
    cells = (monthly.withColumn("cohort", F.when(F.col("client_id").isNotNull(), first))
             .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
             # One row per cohort and month: bounded by the calendar.
             .withColumn("last", F.max("month").over(Window.partitionBy())))
    cohorts = (cells.where(F.col("cohort").isNotNull()).groupBy("cohort", "last")
               .agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "value")))).alias("months")))
    customers = F.col("months")[F.col("cohort")]["active"]
    found = F.try_element_at("months", F.col("month"))
    active = F.coalesce(found["active"], F.lit(0))
    return (cohorts.withColumn("month", F.explode(F.sequence("cohort", "last")))
            .select(_month_text(F.col("cohort")).alias("cohort_month"),
                    (F.col("month") - F.col("cohort")).cast("long").alias("months_since"),
                    customers.alias("cohort_customers"), active.alias("active_customers"),
                    ratio(active, customers).alias("retention"),
                    F.coalesce(found["value"], F.lit(0)).cast(VALUE).alias("total_value")))


def segment_growth_drivers(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Yearly growth in value per age and income segment, split into its causes.

    Years end on 31 October. The change in value is the sum of three effects: of
    more customers, of more transactions per customer and of larger transactions.
    """
    year = (F.year("date_key") + (F.month("date_key") >= 11).cast("int")).cast("long")
    per_customer = (fact.groupBy("client_id", year.alias("year_end"))
                    .agg(F.sum("amount").alias("v"), F.count(F.lit(1)).alias("n")))
    segment = ["age_band", "income_band"]
    yearly = (per_customer.join(customer_dim.select("client_id", *segment), "client_id", "left")
              .groupBy(*segment, "year_end")
              .agg(F.sum("v").alias("v"), F.sum("n").alias("n"), F.count("client_id").alias("c"))
              # A bounded number of segments and years.
              .withColumn("first", F.min("year_end").over(Window.partitionBy()))
              .withColumn("last", F.max("year_end").over(Window.partitionBy())))

    def figure(name: str, later: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("later") == later, F.col(name))), F.lit(0)).alias(name + "0" * later)
    # Each year's figures count for itself and, as those of the year before, for the next.
    both = (yearly.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("year_end", F.col("year_end") + F.col("later")).where("year_end <= last")
            .groupBy(*segment, "year_end", "first")
            .agg(*(figure(name, later) for name in "vnc" for later in (0, 1))))
    v, n, c, v0, n0, c0 = (F.col(x).cast("double") for x in ("v", "n", "c", "v0", "n0", "c0"))
    change = (F.col("v") - F.col("v0")).cast(VALUE)
    compared, new = F.col("year_end") > F.col("first"), F.col("c0") == 0
    effects = {"customer_effect": F.when(new, change.cast("double")).otherwise(F.try_divide((c - c0) * v0, c0)),
               "frequency_effect": F.when(new, 0.0).otherwise(
                   F.try_divide((n - F.try_divide(c * n0, c0)) * v0, n0)),
               "size_effect": F.when(new, 0.0).otherwise(v - F.try_divide(n * v0, n0))}
    return both.select(*segment, "year_end", F.col("v").cast(VALUE).alias("total_value"),
                       F.col("n").alias("txn_count"), F.col("c").alias("active_customers"),
                       F.when(compared, change).alias("value_change"),
                       *(F.when(compared, e).alias(name) for name, e in effects.items()))


def card_limit_utilisation(transactions: DataFrame, card_dim: DataFrame) -> DataFrame:
    """How far each card's monthly spending, net of refunds, uses its limit.

    Every card has a row, unused ones too. Repeated transactions count once.
    """
    paid = transactions.select("transaction_id", "card_id", "amount", F.to_date("transaction_ts").alias("day"))
    # Tasks sized by rows: one holds the months of its cards and the ids of its transactions in memory.
    tasks = tasks_for(paid)
    monthly = (paid.repartition(tasks, "transaction_id").dropDuplicates(["transaction_id"])
               .groupBy("card_id", _month_number(F.col("day")).alias("month"))
               .agg(F.sum("amount").cast(VALUE).alias("value"), F.max("day").alias("last_day"))
               .repartition(tasks, "card_id"))
    card = ["card_id", "client_id", "card_type", "credit_limit"]
    used = (card_dim.select(*card).join(monthly, "card_id", "left").groupBy(*card)
            .agg(F.count("month").alias("active_months"),
                 F.max(F.when(F.col("month").isNotNull(), F.struct("value", (-F.col("month")).alias("back")))).alias("peak"),
                 F.count_if(F.col("value") > F.col("credit_limit")).alias("months_over_limit"),
                 F.max("last_day").alias("last_txn_date")))
    return used.select(*card, "active_months",
                       F.when(F.col("peak").isNotNull(), _month_text(-F.col("peak.back"))).alias("peak_month"),
                       F.col("peak.value").alias("peak_value"),
                       ratio(F.col("peak.value"), F.col("credit_limit")).alias("peak_utilisation"),
                       "months_over_limit", "last_txn_date")


def payment_error_recovery(transactions: DataFrame) -> DataFrame:
    """What follows a failed payment, per channel and error.

    Within 24 hours the customer pays without an error at the same merchant
    (retried), only elsewhere (moved) or not at all (lost).
    """
    paid = (transactions.where("amount > 0").dropDuplicates(["transaction_id"])
            .select("client_id", "merchant_id", "transaction_ts", "amount", "channel", "error_category",
                    F.to_date("transaction_ts").alias("day")))
    clean = F.col("error_category").isNull()
    # A payment can follow errors of its own day and of the day before.
    days = F.when(clean, F.array("day", F.date_sub("day", 1))).otherwise(F.array("day"))
    spread = (paid.withColumn("day", F.explode(days))
              .withColumn("clean_ts", F.when(clean & F.col("client_id").isNotNull(), F.col("transaction_ts"))))

    def next_clean(*keys: str) -> Column:
        # Latest first, so that the running minimum looks ahead; equal times count.
        later = Window.partitionBy(*keys).orderBy(F.col("transaction_ts").desc())
        return F.min("clean_ts").over(later) <= F.col("transaction_ts") + _one_day()
    judged = (spread.withColumn("followed", F.coalesce(next_clean("client_id", "day"), F.lit(False)))
              .withColumn("same", F.coalesce(next_clean("client_id", "day", "merchant_id"), F.lit(False))
                          & F.col("merchant_id").isNotNull())
              .where(~clean)
              .withColumn("error", F.explode(F.array_distinct(F.split("error_category", ",", -1)))))
    lost = ~F.col("followed")
    return (judged.groupBy("channel", "error")
            .agg(F.count(F.lit(1)).alias("errored_txns"), F.sum("amount").cast(VALUE).alias("errored_value"),
                 F.count_if("same").alias("retried_txns"),
                 F.count_if(F.col("followed") & ~F.col("same")).alias("moved_txns"),
                 F.count_if(lost).alias("lost_txns"),
                 F.coalesce(F.sum(F.when(lost, F.col("amount"))), F.lit(0)).cast(VALUE).alias("lost_value"))
            .withColumn("lost_share", ratio(F.col("lost_value"), F.col("errored_value"))))


#: Proposed fraud controls and the payments that each touches. ``recent`` counts
#: online payments of the card in the 24 hours up to the payment, up to three.
CONTROLS = {
    "online": "channel = 'Online'",
    "velocity_2": "recent >= 2",
    "velocity_3": "recent >= 3",
    "merchant": "mcc_group IN ('Industrial & Manufacturing', 'Clothing')",
    "senior": "age_band = '65+'",
    "prepaid": "card_type = 'Debit (Prepaid)'",
}


def _recent_online(payments: DataFrame) -> DataFrame:
    """Add ``recent``: 1, 2 or 3 (or more) online payments of the card within 24 hours; 0 if not online.

    If a time span holds three payments or more, two of them are among the two
    neighbours on either side, so no span has to be counted out.
    """
    online = F.col("channel") == "Online"
    day = F.to_date("transaction_ts")
    spread = (payments.withColumn("ahead", F.explode(F.when(online, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
              .withColumn("day", F.date_add(day, F.col("ahead"))))
    order = Window.partitionBy("card_id", "channel", "day").orderBy("transaction_ts", "transaction_id")
    near = [F.coalesce((t > F.col("transaction_ts") - _one_day()) & (t <= F.col("transaction_ts")), F.lit(False)).cast("int")
            for t in (F.lag("transaction_ts", i).over(order) for i in (-2, -1, 1, 2))]
    known = online & F.col("card_id").isNotNull()
    return (spread.withColumn("recent", F.when(known, F.least(F.lit(3), 1 + sum(near))).otherwise(0))
            .where("ahead = 0").drop("ahead", "day"))


def fraud_control_backtest(fact: DataFrame, dims: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Fraud that each proposed control would have caught, beside the value and customers it disturbs.

    Refunds are no payments, and repeated transactions count once. A control
    that touches nothing has a row of zeros.
    """
    payments = fact.where("amount >= 0").dropDuplicates(["transaction_id"]).select(
        "transaction_id", "transaction_ts", "client_id", "card_id", "mcc_code", "channel", "amount", "is_fraud")
    sums = {"touched_txns": F.count(F.lit(1)), "touched_value": F.sum("amount"),
            "labelled_txns": F.count("is_fraud"), "fraud_txns": F.count_if("is_fraud"),
            "fraud_exposure": F.sum(F.when(F.col("is_fraud"), F.col("amount")))}
    again = [F.sum(name).alias(name) for name in sums]
    reduced = (_recent_online(payments).groupBy("client_id", "card_id", "mcc_code", "channel", "recent")
               .agg(*(c.alias(name) for name, c in sums.items())))
    touched = F.array_compact(F.array(F.lit("all"), *(F.when(F.expr(rule), F.lit(name)) for name, rule in CONTROLS.items())))
    per_customer = (star_join(reduced, dims, ["mcc_group", "age_band", "card_type"])
                    .withColumn("control", F.explode(touched)).groupBy("control", "client_id").agg(*again))
    found = (per_customer.join(customers.select("client_id", "value_decile"), "client_id", "left")
             .groupBy("control").agg(*again, F.count_if(F.col("value_decile") == 1).alias("top_customers")))
    controls = fact.sparkSession.createDataFrame([(name,) for name in ("all", *CONTROLS)], "control string")
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("touched_txns", "touched_value", "top_customers",
                                                          "labelled_txns", "fraud_txns")}

    def share(name: str) -> Column:
        total = F.sum(F.when(F.col("control") == "all", F.col(name))).over(Window.partitionBy())
        return ratio(F.col(name), total)
    return (controls.join(found, "control", "left").withColumns(zero)
            .select("control", "touched_txns", F.col("touched_value").cast(VALUE).alias("touched_value"),
                    share("touched_value").alias("value_share"), "top_customers", "labelled_txns", "fraud_txns",
                    ratio(F.col("fraud_txns"), F.col("labelled_txns")).alias("fraud_rate"),
                    F.col("fraud_exposure").cast(VALUE).alias("fraud_exposure"),
                    share("fraud_exposure").alias("exposure_share"))
            .where("control != 'all'"))
