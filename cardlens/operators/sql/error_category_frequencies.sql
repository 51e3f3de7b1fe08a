-- error_category_frequencies: reference result over the raw feeds, used to test the Spark job.
SELECT error, count(*) AS rows_with_error,
       count(*) FILTER (WHERE parts = 1) AS sole_error_rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM card_transactions) AS share_of_rows
FROM (SELECT unnest(list_distinct(string_split(errors, ','))) AS error,
             len(list_distinct(string_split(errors, ','))) AS parts
      FROM card_transactions WHERE errors IS NOT NULL) e
GROUP BY error
