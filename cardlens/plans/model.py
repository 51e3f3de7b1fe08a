"""The star model over one folder of raw feeds, built lazily.

Every attribute is a lazy DataFrame; nothing runs until an action.  Each
report therefore reads only the feeds, columns and dimensions it touches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import dimensions, fact, staging, summaries
from cardlens.sources.builds import built_table
from cardlens.sources.raw import read_feed


class StarModel:
    def __init__(self, spark: SparkSession, data_dir: str,
                 snapshot=dimensions.SNAPSHOT,
                 calendar=(dimensions.CALENDAR_START, dimensions.CALENDAR_END)):
        self.spark = spark
        self.data_dir = data_dir
        self.snapshot = snapshot
        self.calendar = calendar

    def raw(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, table)

    @cached_property
    def transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw("card_transactions"))

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(self.raw("cardholders"))

    @cached_property
    def cards(self) -> DataFrame:
        return staging.stage_cards(self.raw("payment_cards"))

    @cached_property
    def mcc(self) -> DataFrame:
        return staging.stage_mcc(self.raw("merchant_codes"))

    @cached_property
    def labels(self) -> DataFrame:
        return staging.stage_fraud_labels(self.raw("fraud_labels"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.users)

    @cached_property
    def dim_card(self) -> DataFrame:
        return dimensions.dim_card(self.cards, self.snapshot)

    @cached_property
    def dim_mcc(self) -> DataFrame:
        return dimensions.dim_mcc(self.mcc)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, *self.calendar)

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {"customer": self.dim_customer, "card": self.dim_card,
                "mcc": self.dim_mcc, "date": self.dim_date}

    @cached_property
    def fact(self) -> DataFrame:
        return fact.fact_transactions(self.transactions, self.labels)

    @cached_property
    def customer_value(self) -> DataFrame:
        return summaries.customer_value(self.fact, self.snapshot)

    @cached_property
    def monthly_trend(self) -> DataFrame:
        return summaries.monthly_trend(self.fact)

    def staged_tables(self) -> dict[str, DataFrame]:
        return {"transactions": self.transactions, "users": self.users,
                "cards": self.cards, "mcc": self.mcc, "fraud_labels": self.labels}

    def dimension_tables(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_card": self.dim_card,
                "dim_mcc": self.dim_mcc, "dim_date": self.dim_date}


class BuiltModel(StarModel):
    """The star read back from a finished ``model_rebuild`` output folder,
    with the deliveries taken in since.

    Reports over a built model scan the written ZSTD fact and dimensions
    instead of re-running staging and the label join, which is how a
    scheduled build and many report runs share one expensive pass.
    """

    def __init__(self, spark: SparkSession, data_dir: str, build_dir: str, **kwargs):
        super().__init__(spark, data_dir, **kwargs)
        self.build_dir = build_dir.rstrip("/")

    def _table(self, layer: str, name: str) -> DataFrame:
        return built_table(self.spark, self.build_dir, layer, name)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._table("staging", "transactions")

    @cached_property
    def users(self) -> DataFrame:
        return self._table("staging", "users")

    @cached_property
    def cards(self) -> DataFrame:
        return self._table("staging", "cards")

    @cached_property
    def mcc(self) -> DataFrame:
        return self._table("staging", "mcc")

    @cached_property
    def labels(self) -> DataFrame:
        return self._table("staging", "fraud_labels")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._table("model", "dim_customer")

    @cached_property
    def dim_card(self) -> DataFrame:
        return self._table("model", "dim_card")

    @cached_property
    def dim_mcc(self) -> DataFrame:
        return self._table("model", "dim_mcc")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("model", "dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        return self._table("model", "fact_transactions")

    @cached_property
    def customer_value(self) -> DataFrame:
        return self._table("model", "customer_value")

    @cached_property
    def monthly_trend(self) -> DataFrame:
        return self._table("model", "monthly_trend")
