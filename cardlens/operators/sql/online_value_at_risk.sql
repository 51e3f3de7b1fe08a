-- online_value_at_risk: reference result over the raw feeds, used to test the Spark job.
SELECT v.value_decile, CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_value,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.channel = 'Online'), 0) AS DECIMAL(22,2)) AS online_value,
       count(*) FILTER (WHERE f.channel = 'Online') AS online_txns,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.channel = 'Online'), 0) AS DOUBLE)
         / NULLIF(CAST(sum(f.amount) AS DOUBLE), 0) AS online_value_share,
       CAST(sum(f.amount) FILTER (WHERE f.channel = 'Online' AND f.is_fraud) AS DECIMAL(22,2))
         AS online_fraud_exposure
FROM fact_transactions f JOIN customer_value v ON f.client_id = v.client_id
GROUP BY v.value_decile
