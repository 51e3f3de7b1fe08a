-- customer_recency_segments: reference result over the raw feeds, used to test the Spark job.
SELECT recency_band, count(*) AS customers, CAST(sum(total_value) AS DECIMAL(22,2)) AS total_value,
       CAST(sum(txn_count) AS BIGINT) AS txn_count,
       CAST(sum(total_value) AS DOUBLE) / NULLIF(CAST(sum(sum(total_value)) OVER () AS DOUBLE), 0)
         AS value_share,
       count(*) FILTER (WHERE value_decile = 1) AS top_decile_customers
FROM (SELECT *, CASE WHEN recency_days < 31 THEN '0-30 days' WHEN recency_days < 91 THEN '31-90 days'
                     WHEN recency_days < 366 THEN '91-365 days' ELSE 'over 365 days' END AS recency_band
      FROM customer_value) c
GROUP BY recency_band
