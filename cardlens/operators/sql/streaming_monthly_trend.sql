-- streaming_monthly_trend: reference result over the raw feeds, used to test the Spark job.
SELECT strftime(CAST(transaction_ts AS DATE), '%Y-%m') AS year_month,
       CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_value, count(*) AS monthly_txns
FROM stg_transactions GROUP BY 1
