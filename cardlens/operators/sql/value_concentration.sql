-- value_concentration: reference result over the raw feeds, used to test the Spark job.
SELECT value_decile, count(*) AS customers,
       CAST(sum(total_value) AS DECIMAL(22,2)) AS total_value, CAST(sum(txn_count) AS BIGINT) AS txn_count,
       CAST(sum(total_value) AS DOUBLE) / NULLIF(CAST(sum(sum(total_value)) OVER () AS DOUBLE), 0)
         AS value_share
FROM customer_value GROUP BY value_decile
