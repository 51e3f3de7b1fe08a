-- report_pages_refresh: reference result over the raw feeds, used to test the Spark job.
, page_rows AS (
  SELECT page, grouped_by, e.client_id, e.amount, e.is_fraud,
         CASE grouped_by WHEN 'age_band' THEN age_band WHEN 'income_band' THEN income_band
              WHEN 'credit_band' THEN credit_band WHEN 'mcc_group' THEN mcc_group WHEN 'channel' THEN channel
              WHEN 'card_brand' THEN card_brand WHEN 'card_type' THEN card_type END AS group_value
  FROM enriched e, (VALUES
    ('executive_overview', 'all'), ('executive_overview', 'age_band'), ('executive_overview', 'income_band'),
    ('executive_overview', 'credit_band'), ('segment_detail', 'all'), ('segment_detail', 'income_band'),
    ('segment_detail', 'credit_band'), ('fraud_risk', 'mcc_group'), ('fraud_risk', 'channel'),
    ('fraud_risk', 'card_brand'), ('fraud_risk', 'card_type'), ('fraud_risk', 'age_band')) AS p(page, grouped_by)
  WHERE page != 'segment_detail' OR age_band = '45-54'),
banded AS (SELECT v.*, age_band, income_band, credit_band FROM customer_value v LEFT JOIN dim_customer USING (client_id)),
figures AS (
  SELECT page, grouped_by, group_value, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value, count(*) AS txn_count,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_txn_value, count(DISTINCT client_id) AS active_customers,
         CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT client_id), 0) AS txns_per_customer,
         count(is_fraud) AS labelled_txns, count(*) FILTER (WHERE is_fraud) AS fraud_txns,
         CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
         CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
  FROM page_rows GROUP BY page, grouped_by, group_value)
SELECT f.*, (
  SELECT CAST(sum(total_value) FILTER (WHERE value_decile = 1) AS DOUBLE) / NULLIF(CAST(sum(total_value) AS DOUBLE), 0)
  FROM banded b
  WHERE (f.page != 'segment_detail' OR b.age_band = '45-54')
    AND (f.grouped_by != 'age_band' OR b.age_band IS NOT DISTINCT FROM f.group_value)
    AND (f.grouped_by != 'income_band' OR b.income_band IS NOT DISTINCT FROM f.group_value)
    AND (f.grouped_by != 'credit_band' OR b.credit_band IS NOT DISTINCT FROM f.group_value)) AS top_decile_value_ratio
FROM figures f
