-- streaming_channel_daily_fraud: reference result over the raw feeds, used to test the Spark job.
SELECT date_key, channel,
       count(*) AS txn_count, count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
FROM fact_transactions GROUP BY date_key, channel
