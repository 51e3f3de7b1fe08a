"""What customers spend on over time: shifts between merchant groups, and the order of their uptake."""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.dimensions import CALENDAR_END, CALENDAR_START
from cardlens.session import work_root


def level_stretches(shares: list[float]) -> list[tuple[int, int]]:
    """Cut a series into stretches of nearly constant level: the first and last place of each.

    Minimises the squared differences from each stretch's mean plus a price per
    cut, by the best result for every shorter series. The price rises with the usual
    change from one place to the next, so noise alone is no reason for a cut. Among
    equal results, fewer cuts win, then earlier ones.
    """
    n = len(shares)
    changes = [(b - a) ** 2 for a, b in zip(shares, shares[1:])]
    price = 4 * (sum(changes) / len(changes) / 2) * math.log(n) if changes else 0.0
    slack = 1e-12 * sum(s * s for s in shares)  # what rounding may add up to
    best: list[tuple[float, tuple[int, ...]]] = [(-price, ())]  # cost and starts of stretches, by length
    for end in range(1, n + 1):
        total = squares = 0.0
        found = None
        for start in range(end - 1, -1, -1):
            total += shares[start]
            squares += shares[start] ** 2
            cost = best[start][0] + price + max(squares - total * total / (end - start), 0.0)
            starts = (*best[start][1], start)
            if found is None or cost < found[0] - slack or (cost <= found[0] + slack and (len(starts), starts) < (len(found[1]), found[1])):
                found = cost, starts
        best.append(found)
    starts = best[n][1]
    return list(zip(starts, (s - 1 for s in (*starts[1:], n))))


def merchant_group_shifts(transactions: DataFrame, mcc_dim: DataFrame, first=CALENDAR_START, last=CALENDAR_END) -> DataFrame:
    """Stretches of months in which a merchant group kept its share of all spending.

    Repeated rows count once; months whose spending isn't above 0 are left out.
    """
    day = F.to_date("transaction_ts")
    monthly = (transactions.where(day.between(F.lit(first), F.lit(last))).select("transaction_id", "mcc_code", "amount", day.alias("day"))
               .dropDuplicates(["transaction_id"])
               .groupBy(F.date_format("day", "yyyy-MM").alias("month"), "mcc_code").agg(F.sum("amount").alias("amount"))
               .join(mcc_dim.select("mcc_code", "mcc_group"), "mcc_code", "left")
               .groupBy("month", "mcc_group").agg(F.sum("amount").alias("amount")))
    # A row per month and group from here on, so each group's months fit into one task.
    shares = (monthly.withColumn("whole", F.sum("amount").over(Window.partitionBy("month"))).where("whole > 0")
              .withColumn("months", F.sort_array(F.collect_set("month").over(Window.partitionBy())))
              .where("mcc_group IS NOT NULL")
              .select("mcc_group", "month", "months", (F.col("amount").cast("double") / F.col("whole").cast("double")).alias("share")))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        months, known = list(rows["months"].iloc[0]), dict(zip(rows["month"], rows["share"]))
        series = [known.get(m, 0.0) for m in months]
        return pd.DataFrame([(rows["mcc_group"].iloc[0], months[a], months[b], b - a + 1, math.fsum(series[a:b + 1]) / (b - a + 1))
                             for a, b in level_stretches(series)], columns=["mcc_group", "first_month", "last_month", "months", "mean_share"])
    return shares.groupBy("mcc_group").applyInPandas(
        stretches, "mcc_group string, first_month string, last_month string, months long, mean_share double")


def merchant_group_uptake(transactions: DataFrame, mcc_dim: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Sequences of merchant groups that customers took up in this order.

    Keeps those that at least ``least_share`` of the customers follow, others
    between them allowed. Sequences grow group by group, and only frequent ones are
    grown further; customers that go on alike are counted together.
    """
    work_root(transactions.sparkSession)
    first_use = F.min(F.struct("transaction_ts", "transaction_id"))
    # The lookup is joined once codes are summed up per customer.
    used = (transactions.where("client_id IS NOT NULL").groupBy("client_id", "mcc_code").agg(first_use.alias("first"))
            .join(mcc_dim.select("mcc_code", "mcc_group"), "mcc_code")
            .groupBy("client_id", "mcc_group").agg(F.min("first").alias("first")))
    orders = (used.groupBy("client_id").agg(F.sort_array(F.collect_list(F.struct("first", "mcc_group")))["mcc_group"].alias("rest"))
              .groupBy("rest").agg(F.count("*").alias("n")).checkpoint())
    everyone = orders.agg(F.sum("n")).first()[0] or 1
    ahead, found = orders.select(F.lit(None).cast("string").alias("sequence"), "rest", "n"), []
    while True:
        grown = (ahead.select("sequence", "rest", "n", F.posexplode("rest").alias("at", "group"))
                 .select(F.col("sequence").alias("parent"), F.concat_ws(" > ", "sequence", "group").alias("sequence"),
                         F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n"))
        frequent = (grown.groupBy("sequence", "parent").agg(F.sum("n").alias("customers"))
                    .where(F.col("customers") / F.lit(everyone) >= least_share).checkpoint())
        found.append(frequent.withColumn("length", F.lit(len(found) + 1).cast("long")))
        if frequent.isEmpty():
            break
        ahead = (grown.where(F.size("rest") > 0).join(frequent.select("sequence"), "sequence", "left_semi")
                 .groupBy("sequence", "rest").agg(F.sum("n").alias("n")).checkpoint())
    rows = reduce(DataFrame.union, found)
    before = rows.select(F.col("sequence").alias("parent"), F.col("customers").alias("came_so_far"))
    return rows.join(before, "parent", "left").select(
        F.col("sequence").alias("group_sequence"), "length", "customers", (F.col("customers") / F.lit(everyone)).alias("share"),
        (F.col("customers") / F.col("came_so_far")).alias("next_share"))
