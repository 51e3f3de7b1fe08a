-- segment_value: reference result over the raw feeds, used to test the Spark job.
SELECT age_band, income_band, credit_band,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_value, count(*) AS txn_count,
       count(DISTINCT client_id) AS active_customers,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT client_id), 0) AS txns_per_customer,
       CAST(sum(amount) AS DOUBLE) / NULLIF(CAST(sum(sum(amount)) OVER () AS DOUBLE), 0) AS value_share
FROM enriched GROUP BY age_band, income_band, credit_band
