-- inactive_customers: reference result over the raw feeds, used to test the Spark job.
SELECT count(*) AS customers,
       count(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM stg_transactions
                                                WHERE client_id IS NOT NULL)) AS inactive_customers,
       CAST(count(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM stg_transactions
                                                     WHERE client_id IS NOT NULL)) AS DOUBLE)
         / NULLIF(count(*), 0) AS inactive_share
FROM dim_customer
