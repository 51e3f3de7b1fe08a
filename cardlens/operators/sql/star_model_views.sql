-- Staged feeds, dimensions, fact and summaries as common table expressions
-- over the five raw feeds, written in DuckDB's dialect.  Query files in this
-- folder hold a final SELECT over these names.
-- Rounded ratios use exact integer arithmetic, half away from zero:
--   round(n / d, s) = sign(n) * sign(d) * ((2 * |n| * 10^s + |d|) // (2 * |d|)) / 10^s
WITH
stg_transactions AS (
  SELECT id AS transaction_id, date AS transaction_ts, client_id, card_id,
         CAST(replace(amount, '$', '') AS DECIMAL(12,2)) AS amount,
         replace(use_chip, ' Transaction', '') AS channel,
         merchant_id, merchant_city, merchant_state, mcc AS mcc_code,
         errors AS error_category
  FROM card_transactions),
stg_users AS (
  SELECT id AS client_id, current_age, gender,
         CAST(replace(yearly_income, '$', '') AS DECIMAL(12,2)) AS yearly_income,
         CAST(replace(total_debt, '$', '') AS DECIMAL(12,2)) AS total_debt,
         credit_score, num_credit_cards
  FROM cardholders),
stg_cards AS (
  SELECT id AS card_id, client_id, card_brand, card_type,
         CAST(strptime('1/' || expires, '%d/%m/%Y') AS DATE) AS expiry_date,
         has_chip = 'YES' AS has_chip, num_cards_issued,
         CAST(replace(credit_limit, '$', '') AS DECIMAL(12,2)) AS credit_limit,
         CAST(strptime('1/' || acct_open_date, '%d/%m/%Y') AS DATE) AS acct_open_date
  FROM payment_cards),
stg_mcc AS (SELECT mcc_code, description AS mcc_description FROM merchant_codes),
stg_labels AS (
  SELECT transaction_id, coalesce(label = 'Yes', false) AS is_fraud FROM fraud_labels),
dim_customer AS (
  SELECT client_id, current_age,
         CASE WHEN current_age < 25 THEN '18-24' WHEN current_age < 35 THEN '25-34'
              WHEN current_age < 45 THEN '35-44' WHEN current_age < 55 THEN '45-54'
              WHEN current_age < 65 THEN '55-64' ELSE '65+' END AS age_band,
         gender, yearly_income,
         CASE WHEN yearly_income < 30000 THEN '<$30K' WHEN yearly_income < 50000 THEN '$30-50K'
              WHEN yearly_income < 75000 THEN '$50-75K' WHEN yearly_income < 100000 THEN '$75-100K'
              ELSE '$100K+' END AS income_band,
         total_debt,
         CASE WHEN yearly_income IS NULL OR yearly_income = 0 THEN NULL ELSE
           CAST(sign(total_debt) * sign(yearly_income)
                * ((2 * abs(CAST(total_debt * 100 AS HUGEINT)) * 100 + abs(CAST(yearly_income * 100 AS HUGEINT)))
                   // (2 * abs(CAST(yearly_income * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS debt_to_income,
         credit_score,
         CASE WHEN credit_score < 580 THEN 'Poor (<580)' WHEN credit_score < 670 THEN 'Fair (580-669)'
              WHEN credit_score < 740 THEN 'Good (670-739)' WHEN credit_score < 800 THEN 'Very Good (740-799)'
              ELSE 'Excellent (800+)' END AS credit_band,
         num_credit_cards
  FROM stg_users),
dim_card AS (
  SELECT card_id, client_id, card_brand, card_type, has_chip, num_cards_issued, credit_limit,
         expiry_date, acct_open_date,
         CAST(sign(date_diff('day', acct_open_date, DATE '2019-10-31'))
              * ((2 * abs(CAST(date_diff('day', acct_open_date, DATE '2019-10-31') AS HUGEINT)) * 1000 + 36525)
                 // (2 * 36525)) AS DOUBLE) / 10 AS account_tenure_years
  FROM stg_cards),
dim_mcc AS (
  SELECT mcc_code, mcc_description,
         CASE WHEN mcc_code IN (3722, 3771, 3775) THEN 'Transport & Travel'
              WHEN mcc_code BETWEEN 3000 AND 3999 THEN 'Industrial & Manufacturing'
              WHEN mcc_code BETWEEN 4000 AND 4799 THEN 'Transport & Travel'
              WHEN mcc_code BETWEEN 4800 AND 4999 THEN 'Utilities & Telecom'
              WHEN mcc_code BETWEEN 5000 AND 5499 THEN 'Retail & Grocery'
              WHEN mcc_code BETWEEN 5500 AND 5599 THEN 'Automotive'
              WHEN mcc_code BETWEEN 5600 AND 5699 THEN 'Clothing'
              WHEN mcc_code IN (5812, 5813, 5814) THEN 'Dining'
              WHEN mcc_code BETWEEN 5700 AND 5999 THEN 'Specialty Retail'
              WHEN mcc_code BETWEEN 6000 AND 6299 THEN 'Financial Services'
              WHEN mcc_code BETWEEN 7000 AND 7299 THEN 'Personal Services'
              WHEN mcc_code BETWEEN 7300 AND 7999 THEN 'Business & Entertainment'
              WHEN mcc_code BETWEEN 8000 AND 8999 THEN 'Health & Professional'
              ELSE 'Other' END AS mcc_group
  FROM stg_mcc),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS BIGINT) AS year,
         CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month_num,
         strftime(d, '%b') AS month_name, strftime(d, '%Y-%m') AS year_month,
         CAST(dayofweek(d) AS BIGINT) AS day_of_week, strftime(d, '%a') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2019-11-01', INTERVAL 1 DAY) AS r(d)),
fact_transactions AS (
  SELECT t.transaction_id, CAST(t.transaction_ts AS DATE) AS date_key, t.transaction_ts,
         t.client_id, t.card_id, t.mcc_code, t.amount, t.channel, t.merchant_id,
         t.merchant_city, t.merchant_state, t.error_category, l.is_fraud
  FROM stg_transactions t LEFT JOIN stg_labels l ON t.transaction_id = l.transaction_id),
enriched AS (
  SELECT f.*, c.age_band, c.income_band, c.credit_band, c.gender, k.card_brand, k.card_type,
         k.has_chip, m.mcc_group, d.year_month, d.day_name, d.is_weekend
  FROM fact_transactions f
  LEFT JOIN dim_customer c ON f.client_id = c.client_id
  LEFT JOIN dim_card k ON f.card_id = k.card_id
  LEFT JOIN dim_mcc m ON f.mcc_code = m.mcc_code
  LEFT JOIN dim_date d ON f.date_key = d.date_key),
per_customer AS (
  SELECT client_id, count(*) AS txn_count, sum(amount) AS total_value,
         count(amount) AS amounts, max(date_key) AS last_txn_date
  FROM fact_transactions WHERE client_id IS NOT NULL GROUP BY client_id),
customer_value AS (
  SELECT client_id, txn_count, CAST(total_value AS DECIMAL(22,2)) AS total_value,
         CASE WHEN amounts = 0 THEN NULL ELSE
           CAST(sign(total_value) * ((2 * abs(CAST(total_value * 100 AS HUGEINT)) * 100 + amounts * 100)
                // (2 * amounts * 100)) AS DOUBLE) / 100 END AS avg_txn_value,
         last_txn_date,
         CAST(date_diff('day', last_txn_date, DATE '2019-10-31') AS BIGINT) AS recency_days,
         CAST(ntile(10) OVER (ORDER BY total_value DESC NULLS LAST, client_id) AS BIGINT) AS value_decile,
         CASE WHEN sum(total_value) OVER () = 0 THEN NULL ELSE
           CAST(sign(total_value) * sign(sum(total_value) OVER ())
                * ((2 * abs(CAST(total_value * 100 AS HUGEINT)) * 100000
                    + abs(CAST(sum(total_value) OVER () * 100 AS HUGEINT)))
                   // (2 * abs(CAST(sum(total_value) OVER () * 100 AS HUGEINT)))) AS DOUBLE) / 1000
         END AS pct_of_total_value
  FROM per_customer),
portfolio AS (
  SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS total_value, count(*) AS txn_count,
         CAST(sum(amount) AS DOUBLE) / NULLIF(count(*), 0) AS avg_txn_value,
         count(DISTINCT client_id) AS active_customers,
         CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT client_id), 0) AS txns_per_customer,
         count(is_fraud) AS labelled_txns,
         count(*) FILTER (WHERE is_fraud) AS fraud_txns,
         CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
         CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
  FROM fact_transactions)
