-- orphan_labels: reference result over the raw feeds, used to test the Spark job.
SELECT transaction_id, count(*) AS label_rows, count(*) FILTER (WHERE is_fraud) AS fraud_rows
FROM stg_labels
WHERE transaction_id NOT IN (SELECT transaction_id FROM stg_transactions)
GROUP BY transaction_id
