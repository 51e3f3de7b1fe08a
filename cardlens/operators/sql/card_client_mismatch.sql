-- card_client_mismatch: reference result over the raw feeds, used to test the Spark job.
SELECT t.client_id, t.card_id, k.client_id AS owner_client_id, count(*) AS txn_count,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_value
FROM stg_transactions t JOIN dim_card k ON t.card_id = k.card_id
WHERE t.client_id IS DISTINCT FROM k.client_id
GROUP BY t.client_id, t.card_id, k.client_id
