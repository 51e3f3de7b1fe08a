-- customer_value: reference result over the raw feeds, used to test the Spark job.
SELECT * FROM customer_value
