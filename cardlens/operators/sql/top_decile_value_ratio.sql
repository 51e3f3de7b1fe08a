-- top_decile_value_ratio: reference result over the raw feeds, used to test the Spark job.
SELECT CAST(sum(total_value) FILTER (WHERE value_decile = 1) AS DOUBLE)
       / NULLIF(CAST(sum(total_value) AS DOUBLE), 0) AS top_decile_value_ratio
FROM customer_value
