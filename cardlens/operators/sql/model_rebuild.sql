-- model_rebuild: reference result over the raw feeds, used to test the Spark job.
SELECT * FROM (VALUES
  ('fact_transactions', (SELECT count(*) FROM fact_transactions)),
  ('dim_customer', (SELECT count(*) FROM dim_customer)),
  ('dim_card', (SELECT count(*) FROM dim_card)),
  ('dim_mcc', (SELECT count(*) FROM dim_mcc)),
  ('dim_date', (SELECT count(*) FROM dim_date)),
  ('customer_value', (SELECT count(*) FROM customer_value)),
  ('monthly_trend', (SELECT count(DISTINCT strftime(date_key, '%Y-%m')) FROM fact_transactions)))
  AS t(table_name, row_count)
