"""Takes deliveries of transactions into a finished build, one after the other.

Reports over the build then show the new rows too. Nothing that is written is
changed afterwards: each delivery adds its own transactions and a new version of
the smaller tables. It counts once its report is written, which is the last step.
A refresh that stopped before is simply started again, and a delivery that was
taken in already changes nothing. One refresh of a build may run at a time.

Customers and months are summed over the new rows alone and added to the sums
stored with the delivery before, so the fact is summed whole only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import dimensions, staging, summaries
from cardlens.operators.fact import fact_transactions
from cardlens.plans.build import MODEL_TABLES
from cardlens.plans.jobs import write_table
from cardlens.session import reading_small_parts
from cardlens.sources.builds import built_table, delivery_folders

FACT = "fact_transactions"
REPORT = "table_name string, row_count bigint, added_rows bigint, removed_rows bigint"
#: The stored sums and how they are taken from fact rows.
TOTALS = {"customers": summaries.customer_totals, "months": summaries.monthly_totals}


def changed_rows(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows of ``new`` missing from ``old`` and the reverse, copies counted and NULLs equal."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    left = signed.groupBy(*new.columns).agg(F.sum("_sign").alias("_more"))
    row = left.agg(F.sum(F.greatest("_more", F.lit(0))), F.sum(F.greatest(-F.col("_more"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def refresh_model(spark: SparkSession, feeds: dict[str, DataFrame], delivery: str, build_dir: str,
                  snapshot=dimensions.SNAPSHOT,
                  calendar=(dimensions.CALENDAR_START, dimensions.CALENDAR_END)) -> DataFrame:
    """Take the transactions of ``feeds`` into a build, under the name ``delivery``.

    ``feeds`` holds the five raw feeds; ``card_transactions`` has the new rows
    only, the others are whole. Labels of transactions delivered earlier are
    taken as settled. Returns what changed, one row per model table; for a
    delivery taken in before, what it changed then.
    """
    build_dir = build_dir.rstrip("/")
    earlier, folder = delivery_folders(spark, build_dir)
    if folder is None:
        raise RuntimeError(f"{build_dir} holds no finished build to refresh")
    if earlier:
        reports = spark.read.parquet(*(f"{f}/report" for f in earlier))
        known = reports.where(F.col("delivery") == delivery).drop("delivery")
        if not known.isEmpty():
            return known
    old = {name: built_table(spark, build_dir, "model", name) for name in MODEL_TABLES}

    staged = {"transactions": staging.stage_transactions(feeds["card_transactions"]),
              "users": staging.stage_users(feeds["cardholders"]),
              "cards": staging.stage_cards(feeds["payment_cards"]),
              "mcc": staging.stage_mcc(feeds["merchant_codes"]),
              "fraud_labels": staging.stage_fraud_labels(feeds["fraud_labels"])}
    staged = {name: write_table(table, f"{folder}/staging/{name}") for name, table in staged.items()}
    with reading_small_parts(spark):
        added = write_table(fact_transactions(staged["transactions"], staged["fraud_labels"]),
                            f"{folder}/model/{FACT}", "zstd")
        totals = {}
        for name, summed in TOTALS.items():
            before = spark.read.parquet(f"{earlier[-1]}/totals/{name}") if earlier else summed(old[FACT])
            totals[name] = write_table(summaries.added_totals(before, summed(added)), f"{folder}/totals/{name}")

    new = {"dim_customer": dimensions.dim_customer(staged["users"]),
           "dim_card": dimensions.dim_card(staged["cards"], snapshot),
           "dim_mcc": dimensions.dim_mcc(staged["mcc"]),
           "dim_date": dimensions.dim_date(spark, *calendar),
           "customer_value": summaries.ranked_customers(totals["customers"], snapshot),
           "monthly_trend": summaries.trend_of_months(totals["months"])}
    more = added.count()
    report = [(FACT, old[FACT].count() + more, more, 0)]
    for name, table in new.items():
        written = write_table(table, f"{folder}/model/{name}")
        report.append((name, written.count(), *changed_rows(old[name], written)))
    rows = spark.createDataFrame(report, REPORT).withColumn("delivery", F.lit(delivery)).coalesce(1)
    return write_table(rows, f"{folder}/report").drop("delivery")
