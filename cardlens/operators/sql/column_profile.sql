-- column_profile: reference result over the raw feeds, used to test the Spark job.
-- One SELECT per raw column, in the order of the declared schemas; min and max are
-- left NULL for floating-point columns and for personal or card-security fields.
SELECT 'card_transactions' AS table_name, 'id' AS column_name, count(*) AS row_count,
       count(*) - count(id) AS null_count,
       CAST(count(*) - count(id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT id) AS distinct_count,
       count(id) = count(*) AND count(DISTINCT id) = count(*) AS is_unique,
       count(DISTINCT id) <= 1 AS is_constant,
       CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'date' AS column_name, count(*) AS row_count,
       count(*) - count(date) AS null_count,
       CAST(count(*) - count(date) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT date) AS distinct_count,
       count(date) = count(*) AND count(DISTINCT date) = count(*) AS is_unique,
       count(DISTINCT date) <= 1 AS is_constant,
       strftime(min(date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(date), '%Y-%m-%d %H:%M:%S') AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'client_id' AS column_name, count(*) AS row_count,
       count(*) - count(client_id) AS null_count,
       CAST(count(*) - count(client_id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT client_id) AS distinct_count,
       count(client_id) = count(*) AND count(DISTINCT client_id) = count(*) AS is_unique,
       count(DISTINCT client_id) <= 1 AS is_constant,
       CAST(min(client_id) AS VARCHAR) AS min_value, CAST(max(client_id) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'card_id' AS column_name, count(*) AS row_count,
       count(*) - count(card_id) AS null_count,
       CAST(count(*) - count(card_id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT card_id) AS distinct_count,
       count(card_id) = count(*) AND count(DISTINCT card_id) = count(*) AS is_unique,
       count(DISTINCT card_id) <= 1 AS is_constant,
       CAST(min(card_id) AS VARCHAR) AS min_value, CAST(max(card_id) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'amount' AS column_name, count(*) AS row_count,
       count(*) - count(amount) AS null_count,
       CAST(count(*) - count(amount) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT amount) AS distinct_count,
       count(amount) = count(*) AND count(DISTINCT amount) = count(*) AS is_unique,
       count(DISTINCT amount) <= 1 AS is_constant,
       CAST(min(amount) AS VARCHAR) AS min_value, CAST(max(amount) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'use_chip' AS column_name, count(*) AS row_count,
       count(*) - count(use_chip) AS null_count,
       CAST(count(*) - count(use_chip) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT use_chip) AS distinct_count,
       count(use_chip) = count(*) AND count(DISTINCT use_chip) = count(*) AS is_unique,
       count(DISTINCT use_chip) <= 1 AS is_constant,
       CAST(min(use_chip) AS VARCHAR) AS min_value, CAST(max(use_chip) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'merchant_id' AS column_name, count(*) AS row_count,
       count(*) - count(merchant_id) AS null_count,
       CAST(count(*) - count(merchant_id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT merchant_id) AS distinct_count,
       count(merchant_id) = count(*) AND count(DISTINCT merchant_id) = count(*) AS is_unique,
       count(DISTINCT merchant_id) <= 1 AS is_constant,
       CAST(min(merchant_id) AS VARCHAR) AS min_value, CAST(max(merchant_id) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'merchant_city' AS column_name, count(*) AS row_count,
       count(*) - count(merchant_city) AS null_count,
       CAST(count(*) - count(merchant_city) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT merchant_city) AS distinct_count,
       count(merchant_city) = count(*) AND count(DISTINCT merchant_city) = count(*) AS is_unique,
       count(DISTINCT merchant_city) <= 1 AS is_constant,
       CAST(min(merchant_city) AS VARCHAR) AS min_value, CAST(max(merchant_city) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'merchant_state' AS column_name, count(*) AS row_count,
       count(*) - count(merchant_state) AS null_count,
       CAST(count(*) - count(merchant_state) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT merchant_state) AS distinct_count,
       count(merchant_state) = count(*) AND count(DISTINCT merchant_state) = count(*) AS is_unique,
       count(DISTINCT merchant_state) <= 1 AS is_constant,
       CAST(min(merchant_state) AS VARCHAR) AS min_value, CAST(max(merchant_state) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'zip' AS column_name, count(*) AS row_count,
       count(*) - count(zip) AS null_count,
       CAST(count(*) - count(zip) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT zip) AS distinct_count,
       count(zip) = count(*) AND count(DISTINCT zip) = count(*) AS is_unique,
       count(DISTINCT zip) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'mcc' AS column_name, count(*) AS row_count,
       count(*) - count(mcc) AS null_count,
       CAST(count(*) - count(mcc) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT mcc) AS distinct_count,
       count(mcc) = count(*) AND count(DISTINCT mcc) = count(*) AS is_unique,
       count(DISTINCT mcc) <= 1 AS is_constant,
       CAST(min(mcc) AS VARCHAR) AS min_value, CAST(max(mcc) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'errors' AS column_name, count(*) AS row_count,
       count(*) - count(errors) AS null_count,
       CAST(count(*) - count(errors) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT errors) AS distinct_count,
       count(errors) = count(*) AND count(DISTINCT errors) = count(*) AS is_unique,
       count(DISTINCT errors) <= 1 AS is_constant,
       CAST(min(errors) AS VARCHAR) AS min_value, CAST(max(errors) AS VARCHAR) AS max_value
FROM card_transactions
UNION ALL
SELECT 'cardholders' AS table_name, 'id' AS column_name, count(*) AS row_count,
       count(*) - count(id) AS null_count,
       CAST(count(*) - count(id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT id) AS distinct_count,
       count(id) = count(*) AND count(DISTINCT id) = count(*) AS is_unique,
       count(DISTINCT id) <= 1 AS is_constant,
       CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'current_age' AS column_name, count(*) AS row_count,
       count(*) - count(current_age) AS null_count,
       CAST(count(*) - count(current_age) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT current_age) AS distinct_count,
       count(current_age) = count(*) AND count(DISTINCT current_age) = count(*) AS is_unique,
       count(DISTINCT current_age) <= 1 AS is_constant,
       CAST(min(current_age) AS VARCHAR) AS min_value, CAST(max(current_age) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'retirement_age' AS column_name, count(*) AS row_count,
       count(*) - count(retirement_age) AS null_count,
       CAST(count(*) - count(retirement_age) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT retirement_age) AS distinct_count,
       count(retirement_age) = count(*) AND count(DISTINCT retirement_age) = count(*) AS is_unique,
       count(DISTINCT retirement_age) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'birth_year' AS column_name, count(*) AS row_count,
       count(*) - count(birth_year) AS null_count,
       CAST(count(*) - count(birth_year) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT birth_year) AS distinct_count,
       count(birth_year) = count(*) AND count(DISTINCT birth_year) = count(*) AS is_unique,
       count(DISTINCT birth_year) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'birth_month' AS column_name, count(*) AS row_count,
       count(*) - count(birth_month) AS null_count,
       CAST(count(*) - count(birth_month) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT birth_month) AS distinct_count,
       count(birth_month) = count(*) AND count(DISTINCT birth_month) = count(*) AS is_unique,
       count(DISTINCT birth_month) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'gender' AS column_name, count(*) AS row_count,
       count(*) - count(gender) AS null_count,
       CAST(count(*) - count(gender) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT gender) AS distinct_count,
       count(gender) = count(*) AND count(DISTINCT gender) = count(*) AS is_unique,
       count(DISTINCT gender) <= 1 AS is_constant,
       CAST(min(gender) AS VARCHAR) AS min_value, CAST(max(gender) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'address' AS column_name, count(*) AS row_count,
       count(*) - count(address) AS null_count,
       CAST(count(*) - count(address) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT address) AS distinct_count,
       count(address) = count(*) AND count(DISTINCT address) = count(*) AS is_unique,
       count(DISTINCT address) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'latitude' AS column_name, count(*) AS row_count,
       count(*) - count(latitude) AS null_count,
       CAST(count(*) - count(latitude) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT latitude) AS distinct_count,
       count(latitude) = count(*) AND count(DISTINCT latitude) = count(*) AS is_unique,
       count(DISTINCT latitude) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'longitude' AS column_name, count(*) AS row_count,
       count(*) - count(longitude) AS null_count,
       CAST(count(*) - count(longitude) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT longitude) AS distinct_count,
       count(longitude) = count(*) AND count(DISTINCT longitude) = count(*) AS is_unique,
       count(DISTINCT longitude) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'per_capita_income' AS column_name, count(*) AS row_count,
       count(*) - count(per_capita_income) AS null_count,
       CAST(count(*) - count(per_capita_income) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT per_capita_income) AS distinct_count,
       count(per_capita_income) = count(*) AND count(DISTINCT per_capita_income) = count(*) AS is_unique,
       count(DISTINCT per_capita_income) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'yearly_income' AS column_name, count(*) AS row_count,
       count(*) - count(yearly_income) AS null_count,
       CAST(count(*) - count(yearly_income) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT yearly_income) AS distinct_count,
       count(yearly_income) = count(*) AND count(DISTINCT yearly_income) = count(*) AS is_unique,
       count(DISTINCT yearly_income) <= 1 AS is_constant,
       CAST(min(yearly_income) AS VARCHAR) AS min_value, CAST(max(yearly_income) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'total_debt' AS column_name, count(*) AS row_count,
       count(*) - count(total_debt) AS null_count,
       CAST(count(*) - count(total_debt) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT total_debt) AS distinct_count,
       count(total_debt) = count(*) AND count(DISTINCT total_debt) = count(*) AS is_unique,
       count(DISTINCT total_debt) <= 1 AS is_constant,
       CAST(min(total_debt) AS VARCHAR) AS min_value, CAST(max(total_debt) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'credit_score' AS column_name, count(*) AS row_count,
       count(*) - count(credit_score) AS null_count,
       CAST(count(*) - count(credit_score) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT credit_score) AS distinct_count,
       count(credit_score) = count(*) AND count(DISTINCT credit_score) = count(*) AS is_unique,
       count(DISTINCT credit_score) <= 1 AS is_constant,
       CAST(min(credit_score) AS VARCHAR) AS min_value, CAST(max(credit_score) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'cardholders' AS table_name, 'num_credit_cards' AS column_name, count(*) AS row_count,
       count(*) - count(num_credit_cards) AS null_count,
       CAST(count(*) - count(num_credit_cards) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT num_credit_cards) AS distinct_count,
       count(num_credit_cards) = count(*) AND count(DISTINCT num_credit_cards) = count(*) AS is_unique,
       count(DISTINCT num_credit_cards) <= 1 AS is_constant,
       CAST(min(num_credit_cards) AS VARCHAR) AS min_value, CAST(max(num_credit_cards) AS VARCHAR) AS max_value
FROM cardholders
UNION ALL
SELECT 'payment_cards' AS table_name, 'id' AS column_name, count(*) AS row_count,
       count(*) - count(id) AS null_count,
       CAST(count(*) - count(id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT id) AS distinct_count,
       count(id) = count(*) AND count(DISTINCT id) = count(*) AS is_unique,
       count(DISTINCT id) <= 1 AS is_constant,
       CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'client_id' AS column_name, count(*) AS row_count,
       count(*) - count(client_id) AS null_count,
       CAST(count(*) - count(client_id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT client_id) AS distinct_count,
       count(client_id) = count(*) AND count(DISTINCT client_id) = count(*) AS is_unique,
       count(DISTINCT client_id) <= 1 AS is_constant,
       CAST(min(client_id) AS VARCHAR) AS min_value, CAST(max(client_id) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'card_brand' AS column_name, count(*) AS row_count,
       count(*) - count(card_brand) AS null_count,
       CAST(count(*) - count(card_brand) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT card_brand) AS distinct_count,
       count(card_brand) = count(*) AND count(DISTINCT card_brand) = count(*) AS is_unique,
       count(DISTINCT card_brand) <= 1 AS is_constant,
       CAST(min(card_brand) AS VARCHAR) AS min_value, CAST(max(card_brand) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'card_type' AS column_name, count(*) AS row_count,
       count(*) - count(card_type) AS null_count,
       CAST(count(*) - count(card_type) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT card_type) AS distinct_count,
       count(card_type) = count(*) AND count(DISTINCT card_type) = count(*) AS is_unique,
       count(DISTINCT card_type) <= 1 AS is_constant,
       CAST(min(card_type) AS VARCHAR) AS min_value, CAST(max(card_type) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'card_number' AS column_name, count(*) AS row_count,
       count(*) - count(card_number) AS null_count,
       CAST(count(*) - count(card_number) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT card_number) AS distinct_count,
       count(card_number) = count(*) AND count(DISTINCT card_number) = count(*) AS is_unique,
       count(DISTINCT card_number) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'expires' AS column_name, count(*) AS row_count,
       count(*) - count(expires) AS null_count,
       CAST(count(*) - count(expires) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT expires) AS distinct_count,
       count(expires) = count(*) AND count(DISTINCT expires) = count(*) AS is_unique,
       count(DISTINCT expires) <= 1 AS is_constant,
       CAST(min(expires) AS VARCHAR) AS min_value, CAST(max(expires) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'cvv' AS column_name, count(*) AS row_count,
       count(*) - count(cvv) AS null_count,
       CAST(count(*) - count(cvv) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT cvv) AS distinct_count,
       count(cvv) = count(*) AND count(DISTINCT cvv) = count(*) AS is_unique,
       count(DISTINCT cvv) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'has_chip' AS column_name, count(*) AS row_count,
       count(*) - count(has_chip) AS null_count,
       CAST(count(*) - count(has_chip) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT has_chip) AS distinct_count,
       count(has_chip) = count(*) AND count(DISTINCT has_chip) = count(*) AS is_unique,
       count(DISTINCT has_chip) <= 1 AS is_constant,
       CAST(min(has_chip) AS VARCHAR) AS min_value, CAST(max(has_chip) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'num_cards_issued' AS column_name, count(*) AS row_count,
       count(*) - count(num_cards_issued) AS null_count,
       CAST(count(*) - count(num_cards_issued) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT num_cards_issued) AS distinct_count,
       count(num_cards_issued) = count(*) AND count(DISTINCT num_cards_issued) = count(*) AS is_unique,
       count(DISTINCT num_cards_issued) <= 1 AS is_constant,
       CAST(min(num_cards_issued) AS VARCHAR) AS min_value, CAST(max(num_cards_issued) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'credit_limit' AS column_name, count(*) AS row_count,
       count(*) - count(credit_limit) AS null_count,
       CAST(count(*) - count(credit_limit) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT credit_limit) AS distinct_count,
       count(credit_limit) = count(*) AND count(DISTINCT credit_limit) = count(*) AS is_unique,
       count(DISTINCT credit_limit) <= 1 AS is_constant,
       CAST(min(credit_limit) AS VARCHAR) AS min_value, CAST(max(credit_limit) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'acct_open_date' AS column_name, count(*) AS row_count,
       count(*) - count(acct_open_date) AS null_count,
       CAST(count(*) - count(acct_open_date) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT acct_open_date) AS distinct_count,
       count(acct_open_date) = count(*) AND count(DISTINCT acct_open_date) = count(*) AS is_unique,
       count(DISTINCT acct_open_date) <= 1 AS is_constant,
       CAST(min(acct_open_date) AS VARCHAR) AS min_value, CAST(max(acct_open_date) AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'year_pin_last_changed' AS column_name, count(*) AS row_count,
       count(*) - count(year_pin_last_changed) AS null_count,
       CAST(count(*) - count(year_pin_last_changed) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT year_pin_last_changed) AS distinct_count,
       count(year_pin_last_changed) = count(*) AND count(DISTINCT year_pin_last_changed) = count(*) AS is_unique,
       count(DISTINCT year_pin_last_changed) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'payment_cards' AS table_name, 'card_on_dark_web' AS column_name, count(*) AS row_count,
       count(*) - count(card_on_dark_web) AS null_count,
       CAST(count(*) - count(card_on_dark_web) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT card_on_dark_web) AS distinct_count,
       count(card_on_dark_web) = count(*) AND count(DISTINCT card_on_dark_web) = count(*) AS is_unique,
       count(DISTINCT card_on_dark_web) <= 1 AS is_constant,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM payment_cards
UNION ALL
SELECT 'merchant_codes' AS table_name, 'mcc_code' AS column_name, count(*) AS row_count,
       count(*) - count(mcc_code) AS null_count,
       CAST(count(*) - count(mcc_code) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT mcc_code) AS distinct_count,
       count(mcc_code) = count(*) AND count(DISTINCT mcc_code) = count(*) AS is_unique,
       count(DISTINCT mcc_code) <= 1 AS is_constant,
       CAST(min(mcc_code) AS VARCHAR) AS min_value, CAST(max(mcc_code) AS VARCHAR) AS max_value
FROM merchant_codes
UNION ALL
SELECT 'merchant_codes' AS table_name, 'description' AS column_name, count(*) AS row_count,
       count(*) - count(description) AS null_count,
       CAST(count(*) - count(description) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT description) AS distinct_count,
       count(description) = count(*) AND count(DISTINCT description) = count(*) AS is_unique,
       count(DISTINCT description) <= 1 AS is_constant,
       CAST(min(description) AS VARCHAR) AS min_value, CAST(max(description) AS VARCHAR) AS max_value
FROM merchant_codes
UNION ALL
SELECT 'fraud_labels' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count,
       count(*) - count(transaction_id) AS null_count,
       CAST(count(*) - count(transaction_id) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT transaction_id) AS distinct_count,
       count(transaction_id) = count(*) AND count(DISTINCT transaction_id) = count(*) AS is_unique,
       count(DISTINCT transaction_id) <= 1 AS is_constant,
       CAST(min(transaction_id) AS VARCHAR) AS min_value, CAST(max(transaction_id) AS VARCHAR) AS max_value
FROM fraud_labels
UNION ALL
SELECT 'fraud_labels' AS table_name, 'label' AS column_name, count(*) AS row_count,
       count(*) - count(label) AS null_count,
       CAST(count(*) - count(label) AS DOUBLE) / NULLIF(count(*), 0) AS null_share,
       count(DISTINCT label) AS distinct_count,
       count(label) = count(*) AND count(DISTINCT label) = count(*) AS is_unique,
       count(DISTINCT label) <= 1 AS is_constant,
       CAST(min(label) AS VARCHAR) AS min_value, CAST(max(label) AS VARCHAR) AS max_value
FROM fraud_labels
