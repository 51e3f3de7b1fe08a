-- label_coverage: reference result over the raw feeds, used to test the Spark job.
SELECT labelled, fraud_yes,
       CASE WHEN labelled = 0 THEN NULL ELSE
         CAST((2 * CAST(fraud_yes AS HUGEINT) * 100000 + labelled) // (2 * labelled) AS DOUBLE) / 1000
       END AS fraud_rate_pct
FROM (SELECT count(is_fraud) AS labelled, count(*) FILTER (WHERE is_fraud) AS fraud_yes
      FROM fact_transactions) c
