-- fraud_by_error_category: reference result over the raw feeds, used to test the Spark job.
SELECT error, count(*) AS txn_count, count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
FROM (SELECT unnest(list_distinct(string_split(error_category, ','))) AS error, amount, is_fraud
      FROM fact_transactions WHERE error_category IS NOT NULL
      UNION ALL
      SELECT NULL AS error, amount, is_fraud FROM fact_transactions WHERE error_category IS NULL) e
GROUP BY error
