-- refund_share_by_channel: reference result over the raw feeds, used to test the Spark job.
SELECT channel, strftime(CAST(transaction_ts AS DATE), '%Y-%m') AS year_month,
       count(*) AS txn_count, count(*) FILTER (WHERE amount < 0) AS refund_txns,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(22,2)) AS gross_value,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(22,2)) AS refund_value,
       CAST(sum(amount) AS DECIMAL(22,2)) AS net_value,
       CAST(-coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE), 0)
         AS refund_share
FROM stg_transactions
GROUP BY 1, 2
