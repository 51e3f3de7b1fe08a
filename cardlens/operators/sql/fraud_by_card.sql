-- fraud_by_card: reference result over the raw feeds, used to test the Spark job.
SELECT CASE WHEN grouping(card_brand) = 0 AND grouping(card_type) = 0 THEN 'card_brand,card_type'
            WHEN grouping(card_brand) = 0 THEN 'card_brand' ELSE 'card_type' END AS grouped_by,
       card_brand, card_type,
       count(*) AS txn_count, count(is_fraud) AS labelled_txns,
       count(*) FILTER (WHERE is_fraud) AS fraud_txns,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
FROM enriched
GROUP BY GROUPING SETS ((card_brand, card_type), (card_brand), (card_type))
