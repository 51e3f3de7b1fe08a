-- fraud_by_card_tenure: reference result over the raw feeds, used to test the Spark job.
SELECT *, CAST(fraud_exposure AS DOUBLE) / NULLIF(CAST(sum(fraud_exposure) OVER () AS DOUBLE), 0)
         AS exposure_share
FROM (SELECT CASE WHEN k.account_tenure_years IS NULL THEN NULL
                  WHEN k.account_tenure_years < 1 THEN 'under 1 year'
                  WHEN k.account_tenure_years < 3 THEN '1-3 years'
                  WHEN k.account_tenure_years < 5 THEN '3-5 years'
                  WHEN k.account_tenure_years < 10 THEN '5-10 years'
                  ELSE '10 years or more' END AS tenure_band,
             k.has_chip,
             count(*) AS txn_count, count(f.is_fraud) AS labelled_txns,
             count(*) FILTER (WHERE f.is_fraud) AS fraud_txns,
             CAST(count(*) FILTER (WHERE f.is_fraud) AS DOUBLE) / NULLIF(count(f.is_fraud), 0)
               AS fraud_rate,
             CAST(sum(f.amount) FILTER (WHERE f.is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
      FROM fact_transactions f LEFT JOIN dim_card k ON f.card_id = k.card_id
      GROUP BY 1, 2) g
