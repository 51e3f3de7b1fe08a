-- streaming_card_sessions: reference result over the raw feeds, used to test the Spark job.
, payments AS (SELECT DISTINCT transaction_id, card_id, merchant_id, transaction_ts, amount FROM stg_transactions),
marked AS (
  SELECT *, CASE WHEN transaction_ts <= lag(transaction_ts) OVER own + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts
  FROM payments WINDOW own AS (PARTITION BY card_id ORDER BY transaction_ts, transaction_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY transaction_ts, transaction_id) AS session FROM marked)
SELECT card_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end, count(*) AS txn_count,
       count(DISTINCT merchant_id) AS merchants, sum(amount) AS total_value
FROM numbered GROUP BY card_id, session
