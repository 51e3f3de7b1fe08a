-- customer_cohort_retention: reference result over the raw feeds, used to test the Spark job.
, months AS (
  SELECT CAST(m AS DATE) AS month FROM range(
    (SELECT min(date_trunc('month', date_key)) FROM fact_transactions)::TIMESTAMP,
    (SELECT max(date_key) + 1 FROM fact_transactions)::TIMESTAMP, INTERVAL 1 MONTH) AS r(m)),
first_months AS (
  SELECT client_id, date_trunc('month', min(date_key)) AS cohort
  FROM fact_transactions WHERE client_id IS NOT NULL GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS customers FROM first_months GROUP BY cohort),
activity AS (
  SELECT cohort, date_trunc('month', date_key) AS month, count(DISTINCT client_id) AS active, sum(amount) AS value
  FROM fact_transactions JOIN first_months USING (client_id) GROUP BY ALL)
SELECT strftime(s.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', s.cohort, m.month) AS BIGINT) AS months_since,
       customers AS cohort_customers, coalesce(active, 0) AS active_customers,
       CAST(coalesce(active, 0) AS DOUBLE) / customers AS retention,
       CAST(coalesce(value, 0) AS DECIMAL(22,2)) AS total_value
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN activity a ON a.cohort = s.cohort AND a.month = m.month
