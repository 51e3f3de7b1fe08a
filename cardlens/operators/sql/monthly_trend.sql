-- monthly_trend: reference result over the raw feeds, used to test the Spark job.
SELECT year_month, monthly_value, monthly_txns,
       CAST(sum(monthly_value) OVER w_all AS DECIMAL(22,2)) AS running_value,
       CAST(sign(sum(monthly_value) OVER w3)
            * ((2 * abs(CAST(sum(monthly_value) OVER w3 * 100 AS HUGEINT)) * 100
                + count(*) OVER w3 * 100) // (2 * count(*) OVER w3 * 100)) AS DOUBLE) / 100
         AS moving_avg_3m
FROM (SELECT strftime(date_key, '%Y-%m') AS year_month,
             CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_value, count(*) AS monthly_txns
      FROM fact_transactions GROUP BY 1) m
WINDOW w_all AS (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w3 AS (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
