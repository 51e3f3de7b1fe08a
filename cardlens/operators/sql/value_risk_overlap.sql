-- value_risk_overlap: reference result over the raw feeds, used to test the Spark job.
SELECT age_band, income_band, total_value,
       CAST(total_value AS DOUBLE) / NULLIF(CAST(sum(total_value) OVER () AS DOUBLE), 0) AS value_share,
       fraud_rate, fraud_exposure,
       CAST(fraud_exposure AS DOUBLE) / NULLIF(CAST(sum(fraud_exposure) OVER () AS DOUBLE), 0) AS exposure_share,
       CAST(rank() OVER (ORDER BY total_value DESC NULLS LAST) AS BIGINT) AS value_rank,
       CASE WHEN fraud_exposure IS NOT NULL THEN
         CAST(rank() OVER (ORDER BY fraud_exposure DESC NULLS LAST) AS BIGINT) END AS exposure_rank
FROM (SELECT age_band, income_band, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value,
             CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(count(is_fraud), 0) AS fraud_rate,
             CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(22,2)) AS fraud_exposure
      FROM enriched GROUP BY age_band, income_band) g
