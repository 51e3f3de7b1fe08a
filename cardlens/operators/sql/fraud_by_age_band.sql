-- fraud_by_age_band: reference result over the raw feeds, used to test the Spark job.
SELECT *, CAST(fraud_exposure AS DOUBLE) / NULLIF(CAST(sum(fraud_exposure) OVER () AS DOUBLE), 0) AS exposure_share
FROM (SELECT age_band,
             count(*) AS txn_count, count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
      FROM enriched GROUP BY age_band) g
