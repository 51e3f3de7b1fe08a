-- summary_row_counts: reference result over the raw feeds, used to test the Spark job.
SELECT * FROM (VALUES
  ('customer_value', (SELECT count(DISTINCT client_id) FROM fact_transactions), CAST(NULL AS BIGINT),
   CAST(NULL AS BOOLEAN)),
  ('monthly_trend', (SELECT count(DISTINCT strftime(date_key, '%Y-%m')) FROM fact_transactions), NULL, NULL))
  AS t(table_name, row_count, expected, matches)
