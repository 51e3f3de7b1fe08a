"""The three report pages, refreshed from the tables of a finished build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.dealing import dealt_in_slices
from cardlens.functions.parsing import ratio
from cardlens.operators.measures import BASE_MEASURES, measure_parts, measure_projection, preaggregated_rows
from cardlens.operators.reports import BANDS, segment_drillthrough
from cardlens.plans.jobs import write_table
from cardlens.plans.model import BuiltModel

#: Age band that a page is about (None: all rows) and what it groups by.
PAGES = {
    "executive_overview": (None, ("all", "age_band", "income_band", "credit_band")),
    "segment_detail": ("45-54", ("all", "income_band", "credit_band")),
    "fraud_risk": (None, ("mcc_group", "channel", "card_brand", "card_type", "age_band")),
}


def _grouped(rows: DataFrame, by, parts) -> DataFrame:
    """Aggregate by each attribute alone: ``grouped_by``, ``group_value`` and ``parts``."""
    names = [a for a in by if a != "all"]
    sets = [[a] if a != "all" else [] for a in by]
    label, value = F.lit("all"), F.lit(None).cast("string")
    for a in names:
        label, value = F.when(F.grouping(a) == 0, a).otherwise(label), F.when(F.grouping(a) == 0, F.col(a)).otherwise(value)
    found = rows.groupingSets(sets, *names).agg(*parts, label.alias("grouped_by"), value.alias("group_value"))
    return found.drop(*names)


def report_page(rows: DataFrame, customers: DataFrame, age_band: str | None, by) -> DataFrame:
    """One page: the nine measures and the top decile's share of value per group.

    ``rows`` are fact rows summed per key with their attributes, ``customers``
    the value of each customer with the three bands. The top decile's share
    follows the customer bands alone.
    """
    if age_band is not None:
        rows, customers = rows.where(F.col("age_band") == age_band), customers.where(F.col("age_band") == age_band)
    top = F.sum(F.when(F.col("value_decile") == 1, F.col("total_value")))
    shares = (_grouped(customers, ["all", *(a for a in by if a in BANDS)],
                       [ratio(top, F.sum("total_value")).alias("top_decile_value_ratio")])
              .withColumnsRenamed({"grouped_by": "band", "group_value": "band_value"}))
    own_band = F.col("grouped_by").isin(*BANDS)
    return (_grouped(rows, by, measure_parts(BASE_MEASURES, preaggregated=True)).where("txn_count > 0")
            .join(shares, (F.col("band") == F.when(own_band, F.col("grouped_by")).otherwise("all"))
                  & F.col("band_value").eqNullSafe(F.when(own_band, F.col("group_value"))), "left")
            .select("grouped_by", "group_value", *measure_projection(BASE_MEASURES), "top_decile_value_ratio"))


def refresh_pages(model: BuiltModel, out_dir: str) -> DataFrame:
    """Write a table per page, and the customers of the detail page, under ``out_dir``.

    Earlier ones are replaced. Only tables of the build are read. Returns the
    rows of all pages.
    """
    attributes = ["age_band", "income_band", "credit_band", "mcc_group", "card_brand", "card_type"]
    # With a customer's rows side by side, few customers are in memory at a time.
    fact = dealt_in_slices(model.fact, "client_id", "transaction_id", model.customer_value.select("client_id", "txn_count"))
    rows = write_table(preaggregated_rows(fact, model.dims, attributes, ["channel", "_slice"]).drop("_slice"),
                       f"{out_dir}/page_rows")
    customers = model.customer_value.join(model.dim_customer.select("client_id", *BANDS), "client_id", "left")
    pages = [write_table(report_page(rows, customers, age_band, by), f"{out_dir}/{page}")
             .select(F.lit(page).alias("page"), "*") for page, (age_band, by) in PAGES.items()]
    write_table(segment_drillthrough(model.customer_value, model.dim_customer, PAGES["segment_detail"][0]),
                f"{out_dir}/segment_detail_customers")
    return reduce(DataFrame.union, pages)
