-- raw_feed_validation: reference result over the raw feeds, used to test the Spark job.
SELECT 'card_transactions' AS table_name, 'amount' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE amount IS NULL) AS null_values,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '\$-?[0-9]{1,10}(\.[0-9]{1,2})?')) AS bad_values
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'use_chip' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE use_chip IS NULL) AS null_values,
       count(*) FILTER (WHERE use_chip IS NOT NULL AND use_chip NOT IN ('Swipe Transaction', 'Chip Transaction', 'Online Transaction')) AS bad_values
FROM card_transactions
UNION ALL
SELECT 'cardholders' AS table_name, 'yearly_income' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE yearly_income IS NULL) AS null_values,
       count(*) FILTER (WHERE yearly_income IS NOT NULL AND NOT regexp_full_match(yearly_income, '\$-?[0-9]{1,10}(\.[0-9]{1,2})?')) AS bad_values
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'total_debt' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE total_debt IS NULL) AS null_values,
       count(*) FILTER (WHERE total_debt IS NOT NULL AND NOT regexp_full_match(total_debt, '\$-?[0-9]{1,10}(\.[0-9]{1,2})?')) AS bad_values
FROM cardholders
UNION ALL
SELECT 'payment_cards' AS table_name, 'credit_limit' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE credit_limit IS NULL) AS null_values,
       count(*) FILTER (WHERE credit_limit IS NOT NULL AND NOT regexp_full_match(credit_limit, '\$-?[0-9]{1,10}(\.[0-9]{1,2})?')) AS bad_values
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'expires' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE expires IS NULL) AS null_values,
       count(*) FILTER (WHERE expires IS NOT NULL AND NOT regexp_full_match(expires, '(0?[1-9]|1[0-2])/[0-9]{4}')) AS bad_values
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'acct_open_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE acct_open_date IS NULL) AS null_values,
       count(*) FILTER (WHERE acct_open_date IS NOT NULL AND NOT regexp_full_match(acct_open_date, '(0?[1-9]|1[0-2])/[0-9]{4}')) AS bad_values
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'has_chip' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE has_chip IS NULL) AS null_values,
       count(*) FILTER (WHERE has_chip IS NOT NULL AND has_chip NOT IN ('YES', 'NO')) AS bad_values
FROM payment_cards
UNION ALL
SELECT 'fraud_labels' AS table_name, 'label' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE label IS NULL) AS null_values,
       count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN ('Yes', 'No')) AS bad_values
FROM fraud_labels
