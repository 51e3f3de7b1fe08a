-- date_gaps: reference result over the raw feeds, used to test the Spark job.
SELECT date_key, year_month, day_name FROM dim_date
WHERE date_key NOT IN (SELECT CAST(transaction_ts AS DATE) FROM stg_transactions
                       WHERE transaction_ts IS NOT NULL)
