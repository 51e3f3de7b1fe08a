-- fraud_rate_reconciliation: reference result over the raw feeds, used to test the Spark job.
SELECT c.fraud_rate_pct, p.fraud_rate,
       coalesce(round(p.fraud_rate * 100, 3) = c.fraud_rate_pct,
                c.fraud_rate_pct IS NULL AND p.fraud_rate IS NULL) AS agree
FROM (SELECT CASE WHEN count(is_fraud) = 0 THEN NULL ELSE
        CAST((2 * CAST(count(*) FILTER (WHERE is_fraud) AS HUGEINT) * 100000 + count(is_fraud))
             // (2 * count(is_fraud)) AS DOUBLE) / 1000 END AS fraud_rate_pct
      FROM fact_transactions) c, portfolio p
