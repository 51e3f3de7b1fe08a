-- income_band_distribution: reference result over the raw feeds, used to test the Spark job.
SELECT income_band, count(*) AS customers FROM dim_customer GROUP BY income_band
