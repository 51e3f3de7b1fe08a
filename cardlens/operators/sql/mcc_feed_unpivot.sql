-- mcc_feed_unpivot: reference result over the raw feeds, used to test the Spark job.
SELECT CAST(mcc_code AS VARCHAR) AS mcc_code, description AS mcc_description FROM merchant_codes
