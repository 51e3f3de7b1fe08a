-- dimension_row_counts: reference result over the raw feeds, used to test the Spark job.
SELECT * FROM (VALUES
  ('dim_customer', (SELECT count(*) FROM dim_customer), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN)),
  ('dim_card', (SELECT count(*) FROM dim_card), NULL, NULL),
  ('dim_mcc', (SELECT count(*) FROM dim_mcc), NULL, NULL),
  ('dim_date', (SELECT count(*) FROM dim_date), NULL, NULL))
  AS t(table_name, row_count, expected, matches)
