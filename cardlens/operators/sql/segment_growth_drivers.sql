-- segment_growth_drivers: reference result over the raw feeds, used to test the Spark job.
, yearly AS (
  SELECT age_band, income_band, CAST(year(date_key + INTERVAL 2 MONTHS) AS BIGINT) AS y,
         sum(amount) AS v, count(*) AS n, count(DISTINCT client_id) AS c
  FROM enriched GROUP BY ALL),
present AS (
  SELECT age_band, income_band, y FROM yearly
  UNION SELECT age_band, income_band, y + 1 FROM yearly WHERE y < (SELECT max(y) FROM yearly)),
both_years AS (
  SELECT p.*, coalesce(a.v, 0) AS v, coalesce(a.n, 0) AS n, coalesce(a.c, 0) AS c,
         coalesce(b.v, 0) AS v0, coalesce(b.n, 0) AS n0, coalesce(b.c, 0) AS c0,
         p.y > (SELECT min(y) FROM yearly) AS compared
  FROM present p
  LEFT JOIN yearly a ON a.y = p.y AND a.age_band IS NOT DISTINCT FROM p.age_band
                    AND a.income_band IS NOT DISTINCT FROM p.income_band
  LEFT JOIN yearly b ON b.y = p.y - 1 AND b.age_band IS NOT DISTINCT FROM p.age_band
                    AND b.income_band IS NOT DISTINCT FROM p.income_band)
SELECT age_band, income_band, y AS year_end, CAST(v AS DECIMAL(22,2)) AS total_value, n AS txn_count,
       c AS active_customers, CASE WHEN compared THEN CAST(v - v0 AS DECIMAL(22,2)) END AS value_change,
       CASE WHEN NOT compared THEN NULL WHEN c0 = 0 THEN CAST(v - v0 AS DOUBLE)
            ELSE (c - c0) * CAST(v0 AS DOUBLE) / c0 END AS customer_effect,
       CASE WHEN NOT compared THEN NULL WHEN c0 = 0 THEN 0.0::DOUBLE
            ELSE (n - CAST(c AS DOUBLE) * n0 / c0) * CAST(v0 AS DOUBLE) / n0 END AS frequency_effect,
       CASE WHEN NOT compared THEN NULL WHEN c0 = 0 THEN 0.0::DOUBLE
            ELSE CAST(v AS DOUBLE) - n * CAST(v0 AS DOUBLE) / n0 END AS size_effect
FROM both_years
