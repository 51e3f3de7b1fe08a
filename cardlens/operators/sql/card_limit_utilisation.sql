-- card_limit_utilisation: reference result over the raw feeds, used to test the Spark job.
, monthly AS (
  SELECT card_id, strftime(transaction_ts, '%Y-%m') AS month, sum(amount) AS value,
         max(CAST(transaction_ts AS DATE)) AS last_day
  FROM (SELECT DISTINCT ON (transaction_id) * FROM stg_transactions) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY value DESC, month) AS place FROM monthly)
SELECT d.card_id, d.client_id, d.card_type, d.credit_limit, count(r.month) AS active_months,
       max(r.month) FILTER (WHERE place = 1) AS peak_month,
       CAST(max(r.value) AS DECIMAL(22,2)) AS peak_value,
       CAST(max(r.value) AS DOUBLE) / NULLIF(CAST(d.credit_limit AS DOUBLE), 0) AS peak_utilisation,
       count(*) FILTER (WHERE r.value > d.credit_limit) AS months_over_limit, max(r.last_day) AS last_txn_date
FROM dim_card d LEFT JOIN ranked r ON r.card_id = d.card_id
GROUP BY d.card_id, d.client_id, d.card_type, d.credit_limit
