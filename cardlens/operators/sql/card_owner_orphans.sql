-- card_owner_orphans: reference result over the raw feeds, used to test the Spark job.
SELECT k.card_id, k.client_id, k.card_brand, k.card_type,
       (SELECT count(*) FROM stg_transactions t WHERE t.card_id = k.card_id) AS txn_count
FROM dim_card k
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.client_id = k.client_id)
