-- fraud_by_mcc_group: reference result over the raw feeds, used to test the Spark job.
SELECT mcc_group, total_value, txn_count, labelled_txns, fraud_txns, fraud_rate,
       fraud_exposure,
       fraud_rate / NULLIF(CAST(sum(fraud_txns) OVER () AS DOUBLE)
                           / NULLIF(sum(labelled_txns) OVER (), 0), 0) AS rate_multiple
FROM (SELECT mcc_group, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value,
             count(*) AS txn_count, count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
      FROM enriched GROUP BY mcc_group) g
