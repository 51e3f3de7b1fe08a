-- portfolio_kpis: reference result over the raw feeds, used to test the Spark job.
SELECT p.total_value, p.avg_txn_value, p.txns_per_customer, p.fraud_rate,
       p.fraud_exposure,
       (SELECT CAST(sum(total_value) FILTER (WHERE value_decile = 1) AS DOUBLE)
               / NULLIF(CAST(sum(total_value) AS DOUBLE), 0) FROM customer_value)
         AS top_decile_value_ratio
FROM portfolio p
