-- segment_value_rollup: reference result over the raw feeds, used to test the Spark job.
SELECT concat_ws(',', CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
                      CASE WHEN grouping(income_band) = 0 THEN 'income_band' END,
                      CASE WHEN grouping(credit_band) = 0 THEN 'credit_band' END) AS grouped_by,
       age_band, income_band, credit_band,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_value, count(*) AS txn_count,
       count(DISTINCT client_id) AS active_customers,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT client_id), 0) AS txns_per_customer,
       CAST(sum(amount) AS DOUBLE) / NULLIF((SELECT CAST(sum(amount) AS DOUBLE) FROM fact_transactions), 0)
         AS value_share
FROM enriched GROUP BY CUBE (age_band, income_band, credit_band)
