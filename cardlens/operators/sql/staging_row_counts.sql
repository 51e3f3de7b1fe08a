-- staging_row_counts: reference result over the raw feeds, used to test the Spark job.
SELECT * FROM (VALUES
  ('transactions', (SELECT count(*) FROM stg_transactions), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN)),
  ('users', (SELECT count(*) FROM stg_users), NULL, NULL),
  ('cards', (SELECT count(*) FROM stg_cards), NULL, NULL),
  ('mcc', (SELECT count(*) FROM stg_mcc), NULL, NULL),
  ('fraud_labels', (SELECT count(*) FROM stg_labels), NULL, NULL))
  AS t(table_name, row_count, expected, matches)
