-- fact_fanout_check: reference result over the raw feeds, used to test the Spark job.
SELECT f.n AS fact_rows, t.n AS transaction_rows, f.n - t.n AS extra_rows, r.n AS repeated_label_ids
FROM (SELECT count(*) AS n FROM fact_transactions) f,
     (SELECT count(*) AS n FROM stg_transactions) t,
     (SELECT count(*) AS n FROM (SELECT transaction_id FROM stg_labels GROUP BY transaction_id
                                 HAVING count(*) > 1) d
      WHERE transaction_id IN (SELECT transaction_id FROM stg_transactions)) r
