SELECT 'wh_customers' AS table_name, 'sex' AS column_name, 10 AS declared_length,
    count(*) FILTER (length(sex) > 10) AS violations, max(length(sex))::INTEGER AS max_length
FROM wh_customers
UNION ALL
SELECT 'wh_customers', 'smoker', 5, count(*) FILTER (length(smoker) > 5), max(length(smoker))::INTEGER
FROM wh_customers
UNION ALL
SELECT 'wh_regions', 'region_name', 50, count(*) FILTER (length(region_name) > 50), max(length(region_name))::INTEGER
FROM wh_regions
UNION ALL
SELECT 'wh_claims', 'job_version', 10, count(*) FILTER (length(job_version) > 10), max(length(job_version))::INTEGER
FROM wh_claims
