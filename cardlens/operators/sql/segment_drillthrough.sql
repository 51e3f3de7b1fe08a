-- segment_drillthrough: reference result over the raw feeds, used to test the Spark job.
SELECT c.client_id, c.age_band, c.income_band, c.credit_band, c.gender, v.txn_count,
       v.total_value, v.avg_txn_value, v.last_txn_date, v.recency_days, v.value_decile,
       v.pct_of_total_value
FROM dim_customer c JOIN customer_value v ON c.client_id = v.client_id
WHERE c.age_band = '45-54'
