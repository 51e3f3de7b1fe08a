-- duplicate_transaction_ids: reference result over the raw feeds, used to test the Spark job.
SELECT id AS transaction_id, count(*) AS copies,
       count(DISTINCT (id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
                       merchant_state, zip, mcc, errors)) = 1 AS identical,
       CASE WHEN count(DISTINCT (id, date, client_id, card_id, amount, use_chip, merchant_id,
                                 merchant_city, merchant_state, zip, mcc, errors)) = 1
            THEN CAST(max(CAST(replace(amount, '$', '') AS DECIMAL(12,2))) * (count(*) - 1)
                      AS DECIMAL(22,2)) END AS extra_value
FROM card_transactions GROUP BY id HAVING count(*) > 1
