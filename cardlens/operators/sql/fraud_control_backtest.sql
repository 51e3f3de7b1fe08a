-- fraud_control_backtest: reference result over the raw feeds, used to test the Spark job.
, payments AS (SELECT DISTINCT ON (transaction_id) * FROM enriched WHERE amount >= 0),
recent AS (
  SELECT a.transaction_id, count(*) AS recent
  FROM payments a JOIN payments b ON a.card_id = b.card_id AND b.channel = 'Online'
    AND b.transaction_ts > a.transaction_ts - INTERVAL 24 HOURS AND b.transaction_ts <= a.transaction_ts
  WHERE a.channel = 'Online' GROUP BY a.transaction_id),
marked AS (
  SELECT p.*, coalesce(r.recent, 0) AS recent, v.value_decile
  FROM payments p LEFT JOIN recent r USING (transaction_id) LEFT JOIN customer_value v USING (client_id)),
controls(control) AS (VALUES ('online'), ('velocity_2'), ('velocity_3'), ('merchant'), ('senior'), ('prepaid')),
touched AS (
  SELECT c.control, m.* FROM controls c LEFT JOIN marked m ON CASE c.control
    WHEN 'online' THEN channel = 'Online' WHEN 'velocity_2' THEN recent >= 2 WHEN 'velocity_3' THEN recent >= 3
    WHEN 'merchant' THEN mcc_group IN ('Industrial & Manufacturing', 'Clothing')
    WHEN 'senior' THEN age_band = '65+' WHEN 'prepaid' THEN card_type = 'Debit (Prepaid)' END)
SELECT control, count(transaction_id) AS touched_txns, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS touched_value,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) / NULLIF((SELECT CAST(sum(amount) AS DOUBLE) FROM payments), 0) AS value_share,
       count(DISTINCT client_id) FILTER (WHERE value_decile = 1) AS top_customers,
       count(is_fraud) AS labelled_txns, count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DOUBLE)
         / NULLIF((SELECT CAST(sum(amount) FILTER (WHERE is_fraud) AS DOUBLE) FROM payments), 0) AS exposure_share
FROM touched GROUP BY control
