-- measures_by_gender: reference result over the raw feeds, used to test the Spark job.
SELECT gender,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_value, count(*) AS txn_count,
       CAST(sum(amount) AS DOUBLE) / NULLIF(count(*), 0) AS avg_txn_value,
       count(DISTINCT client_id) AS active_customers,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT client_id), 0) AS txns_per_customer,
       count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
FROM enriched GROUP BY gender
