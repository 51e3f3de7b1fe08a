"""Runnable jobs over a folder of raw feeds.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the five feeds as
``card_transactions``, ``cardholders``, ``payment_cards``, ``merchant_codes``
and ``fraud_labels`` Parquet tables.  Jobs that persist a table write it
under the shared working folder (``spark.checkpoint.dir``), replacing any
earlier copy, and return the table as read back from storage.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import (approx, behaviour, city_names, fraud_patterns, measures,
                                merchant_groups, profiling, quality, reports, summaries)
from cardlens.operators.fact import star_join
from cardlens.plans.model import BuiltModel, StarModel
from cardlens.session import job_path

log = logging.getLogger("cardlens")


#: Rows of one file of a written table. Large files are read in blocks that tasks can't share.
ROWS_PER_FILE = 1_000_000


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it as stored."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


_BUILD: ContextVar[str | None] = ContextVar("build", default=None)


@contextmanager
def reading_build(build_dir: str):
    """Inside this context, jobs read the tables of a finished build instead of the raw feeds."""
    token = _BUILD.set(build_dir)
    try:
        yield
    finally:
        _BUILD.reset(token)


def _model(spark, data_dir) -> StarModel:
    build_dir = _BUILD.get()
    return BuiltModel(spark, data_dir, build_dir) if build_dir else StarModel(spark, data_dir)


def _persist(spark, data_dir, layer, name, df, compression=None) -> DataFrame:
    return write_table(df, job_path(spark, data_dir, layer, name), compression)


# --- staging -------------------------------------------------------------

def staging_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction feed: money as signed decimal, channel from use_chip, zip dropped; one
    row per input row."""
    return _persist(spark, data_dir, "staging", "transactions",
                    _model(spark, data_dir).transactions)


def staging_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cardholder feed with personal fields (address, coordinates, birth data) left out."""
    return _persist(spark, data_dir, "staging", "users", _model(spark, data_dir).users)


def staging_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed card feed: month dates, exact chip flag, money limit; card number, CVV, PIN year
    and dark-web flag left out."""
    return _persist(spark, data_dir, "staging", "cards", _model(spark, data_dir).cards)


def staging_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant category lookup as typed (code, description) rows, text unchanged."""
    return _persist(spark, data_dir, "staging", "mcc", _model(spark, data_dir).mcc)


def staging_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label feed as (transaction_id, is_fraud); true only for 'Yes', repeated rows kept."""
    return _persist(spark, data_dir, "staging", "fraud_labels", _model(spark, data_dir).labels)


# --- dimensions and fact ---------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: age, income and credit bands and debt-to-income at 2 places."""
    return _persist(spark, data_dir, "model", "dim_customer", _model(spark, data_dir).dim_customer)


def dim_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card dimension: account tenure in years at the snapshot, 1 place (negative if opened
    later)."""
    return _persist(spark, data_dir, "model", "dim_card", _model(spark, data_dir).dim_card)


def dim_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant category dimension: each code with one of thirteen groups."""
    return _persist(spark, data_dir, "model", "dim_mcc", _model(spark, data_dir).dim_mcc)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: one row per day of the reporting span."""
    return _persist(spark, data_dir, "model", "dim_date", _model(spark, data_dir).dim_date)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact (ZSTD Parquet) and check its row count against the
    staged transactions: any surplus is label fan-out."""
    m = _model(spark, data_dir)
    stored = _persist(spark, data_dir, "model", "fact_transactions", m.fact, "zstd")
    fact_rows, txn_rows = stored.count(), m.transactions.count()
    if fact_rows != txn_rows:
        log.warning("fact_transactions has %d rows for %d staged transactions "
                    "(%d added by repeated labels)", fact_rows, txn_rows, fact_rows - txn_rows)
    else:
        log.info("fact_transactions: %d rows, no label fan-out", fact_rows)
    return stored


def star_join_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the customer, card, merchant-group and calendar attributes reports
    slice by."""
    m = _model(spark, data_dir)
    return star_join(m.fact, m.dims)


# --- summaries -------------------------------------------------------------

def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active customer: count, net value, mean, last date, recency, value decile and share
    of all value."""
    return _persist(spark, data_dir, "model", "customer_value",
                    _model(spark, data_dir).customer_value)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month with activity: net value, count, running value and three-month moving average."""
    return _persist(spark, data_dir, "model", "monthly_trend",
                    _model(spark, data_dir).monthly_trend)


def top_decile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all value from decile 1, summed from the rounded customer shares."""
    return summaries.top_decile_share(_model(spark, data_dir).customer_value)


def top_decile_value_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile-1 value over all customer value, as an unrounded fraction."""
    return summaries.top_decile_value_ratio(_model(spark, data_dir).customer_value)


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, value and share of value per value decile."""
    return summaries.value_concentration(_model(spark, data_dir).customer_value)


# --- measures --------------------------------------------------------------

def portfolio_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine base measures over the whole fact."""
    return measures.aggregate_measures(_model(spark, data_dir).fact)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline KPIs in one row."""
    return reports.portfolio_kpis(_model(spark, data_dir).fact)


def measures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine base measures per merchant state (NULL state its own group)."""
    m = _model(spark, data_dir)
    return measures.measures(m.fact, m.dims, by=["merchant_state"])


def measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine base measures per calendar month (days outside the calendar: NULL month)."""
    m = _model(spark, data_dir)
    return measures.measures(m.fact, m.dims, by=["year_month"])


def measures_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine base measures per day of the week, with the weekend flag."""
    m = _model(spark, data_dir)
    return measures.measures(m.fact, m.dims, by=["day_name", "is_weekend"])


def measures_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine base measures per customer gender."""
    m = _model(spark, data_dir)
    return measures.measures(m.fact, m.dims, by=["gender"])


def measures_by_any_grain(spark: SparkSession, data_dir: str, by=("mcc_group", "card_type"),
                          where=None, where_attributes=("channel",),
                          names=measures.BASE_MEASURES) -> DataFrame:
    """The general measure service; by default online spend per merchant
    group and card type."""
    m = _model(spark, data_dir)
    if where is None:
        where = F.col("channel") == "Online"
    return measures.measures(m.fact, m.dims, by=list(by), where=where,
                             names=names, where_attributes=[a for a in where_attributes
                                                            if a not in m.fact.columns])


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, fraud rows, fraud rate, exposure and exposure share per month."""
    return reports.monthly_fraud_trend(_model(spark, data_dir).fact)


# --- reports ---------------------------------------------------------------

def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, volume, active customers and value share per crossed age / income / credit
    segment."""
    m = _model(spark, data_dir)
    return reports.segment_value(m.fact, m.dims)


def segment_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """segment_value at every subset of the three bands, grand total included."""
    m = _model(spark, data_dir)
    return reports.segment_value_rollup(m.fact, m.dims)


def segment_drillthrough(spark: SparkSession, data_dir: str, age_band: str = "45-54") -> DataFrame:
    """The active customers of one age band with their value figures (deciles of all customers)."""
    m = _model(spark, data_dir)
    return reports.segment_drillthrough(m.customer_value, m.dim_customer, age_band)


def fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, exposure, exposure share and volume share per channel."""
    return reports.fraud_by_channel(_model(spark, data_dir).fact)


def fraud_by_mcc_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, multiple of the portfolio rate, exposure and value per merchant group."""
    m = _model(spark, data_dir)
    return reports.fraud_by_mcc_group(m.fact, m.dims)


def fraud_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and exposure by card brand, by card type, and by both."""
    m = _model(spark, data_dir)
    return reports.fraud_by_card(m.fact, m.dims)


def fraud_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, exposure and exposure share per customer age band."""
    m = _model(spark, data_dir)
    return reports.fraud_by_age_band(m.fact, m.dims)


def value_risk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age-by-income segment: value share beside fraud rate and exposure share, with ranks."""
    m = _model(spark, data_dir)
    return reports.value_risk_overlap(m.fact, m.dims)


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-decile customers with their segment bands."""
    m = _model(spark, data_dir)
    return reports.retention_target_list(m.customer_value, m.dim_customer)


def online_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value decile: value, online value and share, online fraud exposure."""
    m = _model(spark, data_dir)
    return reports.online_value_at_risk(m.fact.where(F.col("client_id").isNotNull()),
                                        m.customer_value)


# --- checks ----------------------------------------------------------------

def staging_row_counts(spark: SparkSession, data_dir: str, expected=None) -> DataFrame:
    """Row counts of the five staged tables beside caller-supplied expected counts."""
    return quality.row_count_check(spark, _model(spark, data_dir).staged_tables(), expected)


def dimension_row_counts(spark: SparkSession, data_dir: str, expected=None) -> DataFrame:
    """Row counts of the four dimensions beside caller-supplied expected counts."""
    return quality.row_count_check(spark, _model(spark, data_dir).dimension_tables(), expected)


def summary_row_counts(spark: SparkSession, data_dir: str, expected=None) -> DataFrame:
    """Row counts of the two summary tables beside caller-supplied expected counts."""
    m = _model(spark, data_dir)
    # Row counts of the summaries by their definitions (one row per active
    # customer, one per month with activity) without building them.
    tables = {
        "customer_value": m.fact.where(F.col("client_id").isNotNull())
        .select("client_id").distinct(),
        "monthly_trend": m.fact.select(F.date_format("date_key", "yyyy-MM")).distinct(),
    }
    return quality.row_count_check(spark, tables, expected)


def income_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per income band, largest first."""
    return quality.income_band_distribution(_model(spark, data_dir).dim_customer)


def mcc_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant codes per group, largest first."""
    return quality.mcc_group_distribution(_model(spark, data_dir).dim_mcc)


def fact_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows against staged transactions, and the repeated label ids behind any surplus."""
    m = _model(spark, data_dir)
    return quality.fact_fanout_check(m.transactions, m.labels)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, fraud rows and the fraud rate in percent at 3 places."""
    return quality.label_coverage(_model(spark, data_dir).fact)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose customer, card, merchant code or date has no dimension row."""
    m = _model(spark, data_dir)
    return quality.fk_orphans(m.fact, m.dims)


def fraud_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the percent fraud rate and the measure's fraction agree."""
    m = _model(spark, data_dir)
    portfolio = measures.aggregate_measures(m.fact, names=["fraud_rate"])
    return quality.fraud_rate_reconciliation(quality.label_coverage(m.fact), portfolio)


def orphan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids that name no transaction and so vanish from the fact."""
    m = _model(spark, data_dir)
    return quality.orphan_labels(m.labels, m.transactions)


def duplicate_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids given by more than one row, with distinct label texts and whether a
    transaction has the id."""
    m = _model(spark, data_dir)
    return quality.duplicate_label_ids(m.raw("fraud_labels"), m.raw("card_transactions"))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, whether the copies agree, and the value the
    repeats add."""
    return quality.duplicate_transaction_ids(_model(spark, data_dir).raw("card_transactions"))


def card_client_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend on cards registered to another customer, per (payer, card)."""
    m = _model(spark, data_dir)
    return quality.card_client_mismatch(m.transactions, m.dim_card)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholders without any transaction, count and share."""
    m = _model(spark, data_dir)
    return quality.inactive_customers(m.dim_customer, m.transactions)


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days with no transaction."""
    m = _model(spark, data_dir)
    return quality.date_gaps(m.dim_date, m.transactions)


def card_owner_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose owner is not a known customer, with their use count."""
    m = _model(spark, data_dir)
    return quality.card_owner_orphans(m.dim_card, m.dim_customer, m.transactions)


def raw_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checked raw text column: NULLs and values staging would reject or misread."""
    m = _model(spark, data_dir)
    return quality.raw_feed_validation({t: m.raw(t) for t in quality.RAW_TEXT_RULES})


# --- profiles ----------------------------------------------------------------

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: NULLs, distinct values, range, unique and constant flags."""
    m = _model(spark, data_dir)
    return profiling.profile_tables({t: m.raw(t) for t in (
        "card_transactions", "cardholders", "payment_cards", "merchant_codes", "fraud_labels")})


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw value of gender, chip flag and error text; multi-valued errors flagged."""
    m = _model(spark, data_dir)
    return profiling.value_frequencies([
        ("cardholders.gender", m.raw("cardholders"), "gender"),
        ("payment_cards.has_chip", m.raw("payment_cards"), "has_chip"),
        ("card_transactions.errors", m.raw("card_transactions"), "errors"),
    ])


def error_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single errors split from the error lists: rows carrying each, sole-error rows, share."""
    return profiling.error_category_frequencies(_model(spark, data_dir).raw("card_transactions"))


# --- approximate aggregates ------------------------------------------------------

def approx_active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers per month (HLL sketch)."""
    raw = _model(spark, data_dir).raw("card_transactions")
    return approx.approx_active_customers_by_month(raw)


def approx_distinct_merchants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct merchants per merchant state (HLL sketch)."""
    return approx.approx_distinct_merchants_by_state(
        _model(spark, data_dir).raw("card_transactions"))


def approx_amount_quantiles_by_mcc_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per merchant group."""
    m = _model(spark, data_dir)
    return approx.approx_amount_quantiles_by_mcc_group(m.raw("card_transactions"),
                                                       m.raw("merchant_codes"))


def approx_value_decile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated lowest customer total of each value decile, from a quantile sketch."""
    fact = _model(spark, data_dir).fact
    totals = (fact.where(F.col("client_id").isNotNull()).groupBy("client_id")
              .agg(F.sum("amount").alias("total_value")))
    return approx.approx_value_decile_bounds(totals)


# --- feeds, build and export ------------------------------------------------------

def label_feed_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label feed as a flat (transaction_id, is_fraud 0/1) CSV folder."""
    from cardlens.operators.staging import label_flags
    from cardlens.sources.exports import export_label_flags
    m = _model(spark, data_dir)
    return export_label_flags(spark, label_flags(m.raw("fraud_labels")),
                              job_path(spark, data_dir, "exports", "fraud_labels_csv"))


def mcc_feed_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant-code lookup as a flat CSV folder sorted by code as text."""
    from cardlens.sources.exports import export_mcc_lookup
    return export_mcc_lookup(spark, _model(spark, data_dir).mcc,
                             job_path(spark, data_dir, "exports", "mcc_codes_csv"))


def model_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole build to Parquet under the working folder; one row-count row per model table."""
    from cardlens.plans.build import rebuild_model
    return rebuild_model(spark, data_dir, job_path(spark, data_dir, "build"))


def exported_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, then read each exported table back: rows, columns, sensitive columns."""
    from cardlens.plans.build import audit_exported_model, rebuild_model
    out = job_path(spark, data_dir, "build")
    rebuild_model(spark, data_dir, out)
    return audit_exported_model(spark, out)


def customers_kept_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers that any two months share, from one stored sketch per month."""
    sketches = _persist(spark, data_dir, "sketches", "monthly_customers",
                        approx.monthly_customer_sketches(_model(spark, data_dir).raw("card_transactions")))
    return approx.customers_kept_between_months(sketches)


def merchant_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a merchant's city with the one name of its cluster."""
    return city_names.merchant_city_names(_model(spark, data_dir).raw("card_transactions"))


def merchant_group_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a merchant group's share of spending changed its level."""
    m = _model(spark, data_dir)
    return merchant_groups.merchant_group_shifts(m.transactions, m.dim_mcc)


def merchant_group_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which customers take up merchant groups, as frequent sequences."""
    m = _model(spark, data_dir)
    return merchant_groups.merchant_group_uptake(m.transactions, m.dim_mcc)


def drillthrough_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact so that one customer or one day lies in few files; one row per file."""
    from cardlens.sources.drillthrough import export_for_drillthrough
    return export_for_drillthrough(_model(spark, data_dir).fact, job_path(spark, data_dir, "exports", "drillthrough"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund with the payment it takes back, or NULL where none fits."""
    from cardlens.operators.refunds import match_refunds
    return match_refunds(_model(spark, data_dir).transactions)


def stolen_card_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by how well they explain which cards later saw fraud."""
    return fraud_patterns.merchants_behind_stolen_cards(_model(spark, data_dir).fact)


def fraud_after_test_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud in large online payments by the number of small ones in the 24 hours before."""
    return fraud_patterns.fraud_after_test_payments(_model(spark, data_dir).fact)


# --- streaming ----------------------------------------------------------------------

_STREAM_STATE_VERSION = "v2"


def _feed_stream(spark: SparkSession, data_dir: str, name: str = "card_transactions") -> str:
    """A feed of ``data_dir``, a file or a folder of files, as a stream source."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming.sources import is_folder
    feed = feed_path(data_dir, name)
    return feed if is_folder(spark, feed) else f"{data_dir.rstrip('/')}::{name}.parquet"


def _stream_paths(spark, data_dir, name):
    base = job_path(spark, data_dir, "streams", _STREAM_STATE_VERSION, name)
    return base + "/table", base + "/checkpoint"


def streaming_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built from the transaction feed as a stream, appended exactly once."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming import jobs as streams
    table, ckpt = _stream_paths(spark, data_dir, "fact_append")
    return streams.append_fact(spark, _feed_stream(spark, data_dir),
                               feed_path(data_dir, "fraud_labels"), table, ckpt)


def streaming_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact kept current while transactions and labels both stream in."""
    from cardlens.streaming.late_labels import keep_fact_current
    table, ckpt = _stream_paths(spark, data_dir, "late_labels")
    return keep_fact_current(spark, _feed_stream(spark, data_dir), _feed_stream(spark, data_dir, "fraud_labels"), table, ckpt)


def streaming_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value and count kept current from the transaction stream."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming import jobs as streams
    table, ckpt = _stream_paths(spark, data_dir, "monthly_trend")
    return streams.monthly_totals(spark, _feed_stream(spark, data_dir), table, ckpt)


def streaming_channel_daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fraud counts and exposure per channel kept current from the stream."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming import jobs as streams
    table, ckpt = _stream_paths(spark, data_dir, "channel_daily_fraud")
    return streams.channel_daily_fraud(spark, _feed_stream(spark, data_dir),
                                       feed_path(data_dir, "fraud_labels"), table, ckpt)


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer count, net value and last date kept current from the stream."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming import jobs as streams
    table, ckpt = _stream_paths(spark, data_dir, "customer_totals")
    return streams.customer_totals(spark, _feed_stream(spark, data_dir),
                                   feed_path(data_dir, "fraud_labels"), table, ckpt)


def streaming_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's value, decile and share of all value kept current from the stream."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming import jobs as streams
    table, ckpt = _stream_paths(spark, data_dir, "customer_value")
    return streams.customer_value(spark, _feed_stream(spark, data_dir),
                                  feed_path(data_dir, "fraud_labels"), table, ckpt)


def streaming_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's spending sessions kept current from the stream, late rows included."""
    from cardlens.streaming.sessions import card_sessions
    table, ckpt = _stream_paths(spark, data_dir, "card_sessions")
    return card_sessions(spark, _feed_stream(spark, data_dir), table, ckpt)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered behind the feed's progress, per channel and delay class."""
    from cardlens.sources.raw import feed_path
    from cardlens.streaming import late_arrivals
    delays = late_arrivals.arrival_delays(spark, feed_path(data_dir, "card_transactions"))
    return late_arrivals.late_arrival_report(delays)


# --- scoring ------------------------------------------------------------------------

def fraud_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud model trained on labelled rows; one score per unlabelled transaction."""
    from cardlens.operators import scoring
    m = _model(spark, data_dir)
    enriched = star_join(m.fact, m.dims, scoring.ENRICHMENT)
    return scoring.fraud_score_unlabelled(
        enriched, job_path(spark, data_dir, "scores", "fraud_score_unlabelled"),
        model_path=job_path(spark, data_dir, "models", "fraud_gbt"))


def customer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer goes quiet in the three months after the snapshot, with a backtest."""
    from cardlens.operators import churn
    m = _model(spark, data_dir)
    return churn.customer_churn_risk(m.fact, m.customer_value, job_path(spark, data_dir, "scores", "customer_churn_risk"),
                                     job_path(spark, data_dir, "models", "customer_churn"))


# --- further reports ---------------------------------------------------------------

def fraud_by_card_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and exposure per card account-tenure band and chip flag."""
    m = _model(spark, data_dir)
    return reports.fraud_by_card_tenure(m.fact, m.dim_card)


def customer_recency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers, value and top-decile customers per recency band."""
    return reports.customer_recency_segments(_model(spark, data_dir).customer_value)


def fraud_by_error_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and exposure of rows carrying each single error, beside error-free rows."""
    return reports.fraud_by_error_category(_model(spark, data_dir).fact)


def refund_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count and value per channel and month beside gross spend."""
    return reports.refund_share_by_channel(_model(spark, data_dir).transactions)


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between yearly value deciles from each year to the next."""
    return summaries.decile_migration(_model(spark, data_dir).fact)


# --- customers, cards and payments over time ------------------------------------------

def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and value of each month's new customers in every month since."""
    return behaviour.customer_cohort_retention(_model(spark, data_dir).fact)


def segment_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth in value per segment, split into its three causes."""
    m = _model(spark, data_dir)
    return behaviour.segment_growth_drivers(m.fact, m.dim_customer)


def card_limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each card's monthly spending uses its limit."""
    m = _model(spark, data_dir)
    return behaviour.card_limit_utilisation(m.transactions, m.dim_card)


def payment_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers retry, move on or give up after a failed payment."""
    return behaviour.payment_error_recovery(_model(spark, data_dir).transactions)


def fraud_control_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud that proposed controls would have caught, beside the value they disturb."""
    m = _model(spark, data_dir)
    return behaviour.fraud_control_backtest(m.fact, m.dims, m.customer_value)


# --- tolerant load and report pages ----------------------------------------------------

def clean_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean fact and a quarantine of the other transactions, with reasons."""
    from cardlens.plans.clean_load import load_clean_fact
    from cardlens.sources.raw import read_feeds
    return load_clean_fact(read_feeds(spark, data_dir), job_path(spark, data_dir, "clean_load"))


def report_pages_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three report pages from a finished build, which is made first if none is given."""
    from cardlens.plans.build import rebuild_model
    from cardlens.plans.report_pages import refresh_pages
    build_dir = _BUILD.get()
    if not build_dir:
        build_dir = job_path(spark, data_dir, "build")
        rebuild_model(spark, data_dir, build_dir)
    return refresh_pages(BuiltModel(spark, data_dir, build_dir), job_path(spark, data_dir, "pages"))
