-- decile_migration: reference result over the raw feeds, used to test the Spark job.
SELECT coalesce(a.y, b.y - 1) AS year, a.d AS from_decile, b.d AS to_decile, count(*) AS customers
FROM (SELECT y, client_id, d FROM (
        SELECT CAST(year(date_key) AS BIGINT) AS y, client_id,
               CAST(ntile(10) OVER (PARTITION BY year(date_key)
                                    ORDER BY sum(amount) DESC NULLS LAST, client_id) AS BIGINT) AS d
        FROM fact_transactions WHERE client_id IS NOT NULL GROUP BY year(date_key), client_id) t
      WHERE y IS NOT NULL) a
FULL OUTER JOIN
     (SELECT y, client_id, d FROM (
        SELECT CAST(year(date_key) AS BIGINT) AS y, client_id,
               CAST(ntile(10) OVER (PARTITION BY year(date_key)
                                    ORDER BY sum(amount) DESC NULLS LAST, client_id) AS BIGINT) AS d
        FROM fact_transactions WHERE client_id IS NOT NULL GROUP BY year(date_key), client_id) t
      WHERE y IS NOT NULL) b
  ON a.client_id = b.client_id AND b.y = a.y + 1
WHERE coalesce(a.y, b.y - 1) IN (SELECT DISTINCT CAST(year(date_key) AS BIGINT) FROM fact_transactions)
  AND coalesce(a.y, b.y - 1) + 1 IN (SELECT DISTINCT CAST(year(date_key) AS BIGINT) FROM fact_transactions)
GROUP BY 1, 2, 3
