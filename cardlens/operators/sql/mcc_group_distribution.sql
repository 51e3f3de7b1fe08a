-- mcc_group_distribution: reference result over the raw feeds, used to test the Spark job.
SELECT mcc_group, count(*) AS codes FROM dim_mcc GROUP BY mcc_group
