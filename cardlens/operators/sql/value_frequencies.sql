-- value_frequencies: reference result over the raw feeds, used to test the Spark job.
SELECT 'cardholders.gender' AS column_name, gender AS value, count(*) AS rows,
       coalesce(contains(gender, ','), false) AS multi_valued
FROM cardholders GROUP BY gender
UNION ALL
SELECT 'payment_cards.has_chip', has_chip, count(*), coalesce(contains(has_chip, ','), false)
FROM payment_cards GROUP BY has_chip
UNION ALL
SELECT 'card_transactions.errors', errors, count(*), coalesce(contains(errors, ','), false)
FROM card_transactions GROUP BY errors
