-- streaming_customer_totals: reference result over the raw feeds, used to test the Spark job.
SELECT client_id, txn_count, total_value, last_txn_date FROM customer_value
