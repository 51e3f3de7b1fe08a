-- exported_model_audit: reference result over the raw feeds, used to test the Spark job.
SELECT table_name, row_count, CAST(column_count AS BIGINT) AS column_count,
       CAST(sensitive_columns AS BIGINT) AS sensitive_columns
FROM (VALUES
  ('fact_transactions', (SELECT count(*) FROM fact_transactions), 13, 0),
  ('dim_customer', (SELECT count(*) FROM dim_customer), 11, 0),
  ('dim_card', (SELECT count(*) FROM dim_card), 10, 0),
  ('dim_mcc', (SELECT count(*) FROM dim_mcc), 3, 0),
  ('dim_date', (SELECT count(*) FROM dim_date), 9, 0),
  ('customer_value', (SELECT count(*) FROM customer_value), 8, 0),
  ('monthly_trend', (SELECT count(DISTINCT strftime(date_key, '%Y-%m')) FROM fact_transactions), 5, 0))
  AS t(table_name, row_count, column_count, sensitive_columns)
