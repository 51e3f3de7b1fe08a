-- top_decile_share: reference result over the raw feeds, used to test the Spark job.
SELECT CAST(round(sum(CAST(pct_of_total_value AS DECIMAL(18,3))), 1) AS DOUBLE)
       AS top_decile_pct
FROM customer_value WHERE value_decile = 1
