-- fk_orphans: reference result over the raw feeds, used to test the Spark job.
SELECT
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.client_id = f.client_id)) AS bad_customer_fk,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_card k WHERE k.card_id = f.card_id)) AS bad_card_fk,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_mcc m WHERE m.mcc_code = f.mcc_code)) AS bad_mcc_fk,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)) AS bad_date_fk
FROM fact_transactions f
