-- duplicate_label_ids: reference result over the raw feeds, used to test the Spark job.
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS distinct_labels,
       transaction_id IN (SELECT id FROM card_transactions) AS matched
FROM fraud_labels GROUP BY transaction_id HAVING count(*) > 1
