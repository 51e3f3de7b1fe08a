"""The whole build: raw feeds to staged tables, dimensions, fact and
summaries, all written as Parquet, with checks after each stage.

Every stage reads the previous stage's tables back from storage, which cuts
the lineage: a lost executor recomputes from the last written table, never
from the raw feeds.  Every table is replaced on rerun, and each write is one
Spark job whose files are published only when the job commits, so an
interrupted build that is simply started again ends with the same tables as
an uninterrupted one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import dimensions, fact, quality, staging, summaries
from cardlens.plans.jobs import write_table
from cardlens.schemas import MODEL_TABLE_WIDTHS, RAW_FEEDS, SENSITIVE_COLUMNS
from cardlens.session import reading_small_parts
from cardlens.sources.builds import built_table, name_build
from cardlens.sources.raw import read_feed

log = logging.getLogger("cardlens")

MODEL_TABLES = tuple(MODEL_TABLE_WIDTHS)
# Independent tables of one stage are written as concurrent Spark jobs, so
# small tables do not wait behind the transaction-sized ones.
CONCURRENT_WRITES = 4


def _check(name: str, df: DataFrame, checks: list) -> None:
    """Run a small check frame, log it and keep its rows for the report."""
    for row in df.collect():
        log.info("check %s: %s", name, row.asDict())
        checks.append((name, str(row.asDict())))


def rebuild_model(spark: SparkSession, data_dir: str, out_dir: str,
                  snapshot=dimensions.SNAPSHOT,
                  calendar=(dimensions.CALENDAR_START, dimensions.CALENDAR_END),
                  expected_counts: dict[str, int] | None = None,
                  feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build every table under ``out_dir``; one (table_name, row_count) row
    per model table, counted from the written table.

    ``feeds`` replaces raw feeds of ``data_dir``, by name. Deliveries that an
    earlier build in this folder took in no longer count.
    """
    out = out_dir.rstrip("/")
    checks: list = []
    name_build(spark, out)

    def put(layer, name, df, compression=None):
        return write_table(df, f"{out}/{layer}/{name}", compression)

    def put_all(layer, frames: dict) -> dict:
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            futures = {name: pool.submit(put, layer, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    feeds = feeds or {}
    raw = {t: feeds[t] if t in feeds else read_feed(spark, data_dir, t) for t in RAW_FEEDS}
    stg = put_all("staging", {
        "transactions": staging.stage_transactions(raw["card_transactions"]),
        "users": staging.stage_users(raw["cardholders"]),
        "cards": staging.stage_cards(raw["payment_cards"]),
        "mcc": staging.stage_mcc(raw["merchant_codes"]),
        "fraud_labels": staging.stage_fraud_labels(raw["fraud_labels"]),
    })
    _check("staging_row_counts", quality.row_count_check(spark, stg, expected_counts), checks)

    model = put_all("model", {
        "dim_customer": dimensions.dim_customer(stg["users"]),
        "dim_card": dimensions.dim_card(stg["cards"], snapshot),
        "dim_mcc": dimensions.dim_mcc(stg["mcc"]),
        "dim_date": dimensions.dim_date(spark, *calendar),
    })
    _check("dimension_row_counts", quality.row_count_check(
        spark, {k: model[k] for k in ("dim_customer", "dim_card", "dim_mcc", "dim_date")},
        expected_counts), checks)

    with reading_small_parts(spark):
        model["fact_transactions"] = put(
            "model", "fact_transactions",
            fact.fact_transactions(stg["transactions"], stg["fraud_labels"]), "zstd")
        dims = {"customer": model["dim_customer"], "card": model["dim_card"],
                "mcc": model["dim_mcc"], "date": model["dim_date"]}
        _check("fact_fanout_check", quality.fact_fanout_check(
            stg["transactions"], stg["fraud_labels"], model["fact_transactions"]), checks)
        _check("label_coverage", quality.label_coverage(model["fact_transactions"]), checks)
        _check("fk_orphans", quality.fk_orphans(model["fact_transactions"], dims), checks)

        model.update(put_all("model", {
            "customer_value": summaries.customer_value(model["fact_transactions"], snapshot),
            "monthly_trend": summaries.monthly_trend(model["fact_transactions"]),
        }))
        _check("summary_row_counts", quality.row_count_check(
            spark, {k: model[k] for k in ("customer_value", "monthly_trend")}, expected_counts),
            checks)

    for name, df in model.items():
        leaked = [c for c in df.columns if c in SENSITIVE_COLUMNS]
        if leaked:
            raise RuntimeError(f"{name} would carry sensitive column(s) {leaked}")
    put("checks", "build_checks",
        spark.createDataFrame(checks, "check_name string, result string").coalesce(1))

    counts = [(name, model[name].count()) for name in MODEL_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def audit_exported_model(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read each exported model table back on its own: rows, columns and the
    number of sensitive columns (always expected to be 0).  A table whose
    write never committed is refused rather than counted."""
    rows = []
    for name in MODEL_TABLES:
        df = built_table(spark, out_dir.rstrip("/"), "model", name)
        sensitive = sum(1 for c in df.columns if c in SENSITIVE_COLUMNS)
        rows.append((name, df.count(), len(df.columns), sensitive))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, column_count bigint, "
              "sensitive_columns bigint")
