-- retention_target_list: reference result over the raw feeds, used to test the Spark job.
SELECT v.client_id, v.txn_count, v.total_value, v.recency_days, v.pct_of_total_value,
       c.age_band, c.income_band, c.credit_band
FROM customer_value v LEFT JOIN dim_customer c ON v.client_id = c.client_id
WHERE v.value_decile = 1
