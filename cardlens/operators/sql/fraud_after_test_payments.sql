-- fraud_after_test_payments: reference result over the raw feeds, used to test the Spark job.
, online AS (
  SELECT DISTINCT transaction_id, card_id, transaction_ts, amount, is_fraud FROM fact_transactions WHERE channel = 'Online'),
counted AS (
  SELECT l.transaction_id, l.amount, l.is_fraud,
         (SELECT count(*) FROM online s WHERE s.card_id = l.card_id AND s.amount > 0 AND s.amount < 10
            AND s.transaction_ts > l.transaction_ts - INTERVAL 24 HOUR AND s.transaction_ts <= l.transaction_ts) AS test_payments
  FROM online l WHERE l.amount >= 100)
SELECT test_payments, count(*) AS large_txns, sum(amount) AS large_value, count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       sum(amount) FILTER (WHERE is_fraud) AS fraud_exposure
FROM counted GROUP BY test_payments
