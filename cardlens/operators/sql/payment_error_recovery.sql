-- payment_error_recovery: reference result over the raw feeds, used to test the Spark job.
, paid AS (SELECT DISTINCT ON (transaction_id) * FROM stg_transactions WHERE amount > 0),
judged AS (
  SELECT e.transaction_id, any_value(e.channel) AS channel, any_value(e.amount) AS amount,
         any_value(e.error_category) AS errors, count(c.transaction_id) AS followed,
         count(*) FILTER (WHERE c.merchant_id = e.merchant_id) AS same
  FROM paid e LEFT JOIN (SELECT * FROM paid WHERE error_category IS NULL) c
    ON c.client_id = e.client_id AND c.transaction_ts >= e.transaction_ts
       AND c.transaction_ts <= e.transaction_ts + INTERVAL 24 HOURS
  WHERE e.error_category IS NOT NULL GROUP BY e.transaction_id),
single AS (SELECT *, unnest(list_distinct(string_split(errors, ','))) AS error FROM judged)
SELECT channel, error, count(*) AS errored_txns, CAST(sum(amount) AS DECIMAL(22,2)) AS errored_value,
       count(*) FILTER (WHERE same > 0) AS retried_txns,
       count(*) FILTER (WHERE followed > 0 AND same = 0) AS moved_txns,
       count(*) FILTER (WHERE followed = 0) AS lost_txns,
       CAST(coalesce(sum(amount) FILTER (WHERE followed = 0), 0) AS DECIMAL(22,2)) AS lost_value,
       CAST(coalesce(sum(amount) FILTER (WHERE followed = 0), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS lost_share
FROM single GROUP BY channel, error
