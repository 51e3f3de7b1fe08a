"""Data-quality checks: row counts, label coverage, fan-out, orphans and
duplicates.  Each check reports; none raises, so a bad feed is described
rather than silently absorbed.  Key checks aggregate the big side by key
before any join, so a hot key costs one row per map task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardlens.functions.dealing import dealt_by_key
from cardlens.functions.parsing import MONEY, ratio, rounded_ratio


def _count_row(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def row_count_check(spark: SparkSession, tables: dict[str, DataFrame],
                    expected: dict[str, int] | None = None) -> DataFrame:
    """One row per named table: its row count beside the expected count."""
    expected = expected or {}
    counts = None
    for name, df in tables.items():
        row = _count_row(df, name)
        counts = row if counts is None else counts.unionByName(row)
    exp_schema = StructType([StructField("table_name", StringType()),
                             StructField("expected", LongType())])
    exp = spark.createDataFrame([(k, expected.get(k)) for k in tables], exp_schema)
    return (counts.join(F.broadcast(exp), "table_name", "left")
            .select("table_name", "row_count", "expected",
                    (F.col("row_count") == F.col("expected")).alias("matches")))


def income_band_distribution(customer_dim: DataFrame) -> DataFrame:
    return (customer_dim.groupBy("income_band").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "income_band"))


def mcc_group_distribution(mcc_dim: DataFrame) -> DataFrame:
    return (mcc_dim.groupBy("mcc_group").agg(F.count(F.lit(1)).alias("codes"))
            .orderBy(F.desc("codes"), "mcc_group"))


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, with the number of rows."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def fact_fanout_check(transactions: DataFrame, labels: DataFrame,
                      fact: DataFrame | None = None) -> DataFrame:
    """Rows that the label join adds, and the transaction ids whose labels repeat.

    Both tables are counted per id in one pass. With a written ``fact``, its own
    rows are counted instead of the rows that the join should give.
    """
    ids = transactions.select("transaction_id", F.lit(1).alias("_row"), F.lit(0).alias("_label"))
    labelled = labels.where("transaction_id IS NOT NULL").select("transaction_id", F.lit(0), F.lit(1))
    per_id = (dealt_by_key(ids.union(labelled), "transaction_id").groupBy("transaction_id")
              .agg(F.sum("_row").alias("_rows"), F.sum("_label").alias("_labels")).where("_rows > 0"))
    found = per_id.agg(
        F.coalesce(F.sum(F.col("_rows") * F.greatest("_labels", F.lit(1))), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("transaction_rows"),
        F.count_if(F.col("_labels") > 1).alias("repeated_label_ids"))
    if fact is not None:
        found = found.drop("fact_rows").crossJoin(fact.agg(F.count(F.lit(1)).alias("fact_rows")))
    return found.select("fact_rows", "transaction_rows",
                        (F.col("fact_rows") - F.col("transaction_rows")).alias("extra_rows"),
                        "repeated_label_ids")


def label_coverage(fact: DataFrame) -> DataFrame:
    g = fact.agg(F.count("is_fraud").alias("labelled"),
                 F.count_if(F.col("is_fraud")).alias("fraud_yes"))
    return g.select("labelled", "fraud_yes",
                    rounded_ratio(F.col("fraud_yes"), F.col("labelled"), 3, factor=100)
                    .alias("fraud_rate_pct"))


def fraud_rate_reconciliation(coverage: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Do the build's percent rate and the report measure's fraction agree?"""
    both = coverage.select("fraud_rate_pct").crossJoin(portfolio.select("fraud_rate"))
    # As a decimal first: times 100, a double may fall just short of a rounding tie.
    as_pct = F.round(F.col("fraud_rate").cast("decimal(30,20)") * 100, 3).cast("double")
    agree = F.coalesce(as_pct == F.col("fraud_rate_pct"),
                       F.col("fraud_rate_pct").isNull() & F.col("fraud_rate").isNull())
    return both.select("fraud_rate_pct", "fraud_rate", agree.alias("agree"))


def fk_orphans(fact: DataFrame, dims) -> DataFrame:
    """Fact rows whose key has no dimension row, per dimension; a NULL key is an orphan.

    The fact is read once and summed per customer and card before those two
    dimensions are joined.
    """
    def keys(name: str, key: str) -> DataFrame:
        return dims[name].select(F.col(key), F.lit(True).alias(f"_{name}")).distinct()

    missing = {name: F.col(f"_{name}").isNull() for name in ("customer", "card", "mcc", "date")}
    per_card = (fact.select("client_id", "card_id", "mcc_code", "date_key")
                .join(keys("mcc", "mcc_code"), "mcc_code", "left")
                .join(keys("date", "date_key"), "date_key", "left")
                .groupBy("client_id", "card_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(missing["mcc"]).alias("_bad_mcc"),
                     F.count_if(missing["date"]).alias("_bad_date")))
    found = (per_card.join(keys("customer", "client_id"), "client_id", "left")
             .join(keys("card", "card_id"), "card_id", "left"))
    sums = {"bad_customer_fk": F.when(missing["customer"], F.col("_rows")),
            "bad_card_fk": F.when(missing["card"], F.col("_rows")),
            "bad_mcc_fk": F.col("_bad_mcc"), "bad_date_fk": F.col("_bad_date")}
    return found.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()))


def orphan_labels(labels: DataFrame, transactions: DataFrame) -> DataFrame:
    per_id = (labels.groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("label_rows"),
                   F.count_if(F.col("is_fraud")).alias("fraud_rows")))
    return per_id.join(transactions.select("transaction_id").distinct(),
                       "transaction_id", "left_anti")


def duplicate_label_ids(raw_labels: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Label ids given by two or more rows: copies, distinct label texts (NULL
    counting as one) and whether a transaction carries the id."""
    per_id = (raw_labels.groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("copies"),
                   (F.count_distinct("label") +
                    F.max(F.col("label").isNull().cast("int"))).cast("long")
                   .alias("distinct_labels"))
              .where(F.col("copies") > 1))
    txn_ids = raw_transactions.select(F.col("id").alias("transaction_id")).distinct() \
        .withColumn("matched", F.lit(True))
    return (per_id.join(txn_ids, "transaction_id", "left")
            .select("transaction_id", "copies", "distinct_labels",
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))


def duplicate_transaction_ids(raw_transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, whether all copies are equal
    in every column (NULLs equal), and the value the repeats add.

    Ids are counted first, so that only rows of repeated ids are compared whole.
    """
    repeated = (raw_transactions.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("id"))
    whole_row = F.struct(*[F.col(c) for c in raw_transactions.columns])
    amount = F.replace(F.col("amount"), F.lit("$"), F.lit("")).try_cast(MONEY)
    per_id = (raw_transactions.join(repeated, "id", "left_semi")
              .groupBy(F.col("id").alias("transaction_id"))
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_distinct(whole_row).alias("_versions"),
                   F.max(amount).alias("_amount"))
              .where(F.col("copies") > 1))
    identical = F.col("_versions") == 1
    extra = F.when(identical, (F.col("_amount") * (F.col("copies") - 1))
                   .cast("decimal(22,2)"))
    return per_id.select("transaction_id", "copies", identical.alias("identical"),
                         extra.alias("extra_value"))


def card_client_mismatch(transactions: DataFrame, card_dim: DataFrame) -> DataFrame:
    """Spend on a card registered to another customer, per (payer, card)."""
    per_pair = (transactions.groupBy("client_id", "card_id")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.sum("amount").alias("total_value")))
    owners = card_dim.select("card_id", F.col("client_id").alias("owner_client_id"))
    return (per_pair.join(owners, "card_id")
            .where(~F.col("client_id").eqNullSafe(F.col("owner_client_id")))
            .select("client_id", "card_id", "owner_client_id", "txn_count", "total_value"))


def inactive_customers(customer_dim: DataFrame, transactions: DataFrame) -> DataFrame:
    active = transactions.select("client_id").distinct()
    inactive = customer_dim.join(active, "client_id", "left_anti")
    a = customer_dim.agg(F.count(F.lit(1)).alias("customers"))
    b = inactive.agg(F.count(F.lit(1)).alias("inactive_customers"))
    return a.crossJoin(b).select("customers", "inactive_customers",
                                 ratio(F.col("inactive_customers"), F.col("customers"))
                                 .alias("inactive_share"))


def date_gaps(date_dim: DataFrame, transactions: DataFrame) -> DataFrame:
    days = transactions.select(F.to_date("transaction_ts").alias("date_key")).distinct()
    return (date_dim.join(days, "date_key", "left_anti")
            .select("date_key", "year_month", "day_name"))


def card_owner_orphans(card_dim: DataFrame, customer_dim: DataFrame,
                       transactions: DataFrame) -> DataFrame:
    orphans = card_dim.join(customer_dim.select("client_id"), "client_id", "left_anti")
    uses = transactions.groupBy("card_id").agg(F.count(F.lit(1)).alias("_uses"))
    return (orphans.join(uses, "card_id", "left")
            .select("card_id", "client_id", "card_brand", "card_type",
                    F.coalesce(F.col("_uses"), F.lit(0)).alias("txn_count")))


# Rules a raw text value must follow for staging to read it as intended.
MONEY_PATTERN = r"^\$-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
MONTH_PATTERN = r"^(0?[1-9]|1[0-2])/[0-9]{4}\z"
USE_CHIP_VALUES = ("Swipe Transaction", "Chip Transaction", "Online Transaction")
HAS_CHIP_VALUES = ("YES", "NO")
LABEL_VALUES = ("Yes", "No")

RAW_TEXT_RULES = {
    "card_transactions": [("amount", "money"), ("use_chip", USE_CHIP_VALUES)],
    "cardholders": [("yearly_income", "money"), ("total_debt", "money")],
    "payment_cards": [("credit_limit", "money"), ("expires", "month"),
                      ("acct_open_date", "month"), ("has_chip", HAS_CHIP_VALUES)],
    "fraud_labels": [("label", LABEL_VALUES)],
}


def _breaks_rule(c, rule):
    if rule == "money":
        return ~c.rlike(MONEY_PATTERN)
    if rule == "month":
        return ~c.rlike(MONTH_PATTERN)
    return ~c.isin(*rule)


def raw_feed_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """Per checked raw column: rows, NULLs and non-NULL values staging would
    reject or misread.  One aggregation (one scan) per table."""
    out = None
    for table, rules in RAW_TEXT_RULES.items():
        df = raw[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for column, rule in rules:
            c = F.col(column)
            aggs += [F.count_if(c.isNull()).alias(f"{column}__nulls"),
                     F.count_if(c.isNotNull() & _breaks_rule(c, rule)).alias(f"{column}__bad")]
        g = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"),
                                  F.lit(column).alias("column_name"),
                                  F.col("_rows").alias("row_count"),
                                  F.col(f"{column}__nulls").alias("null_values"),
                                  F.col(f"{column}__bad").alias("bad_values"))
                         for column, _ in rules])
        part = g.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out
