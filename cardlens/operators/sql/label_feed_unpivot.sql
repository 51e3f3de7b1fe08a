-- label_feed_unpivot: reference result over the raw feeds, used to test the Spark job.
SELECT transaction_id, CAST(coalesce(label = 'Yes', false) AS INTEGER) AS is_fraud FROM fraud_labels
