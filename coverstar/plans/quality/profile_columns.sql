WITH names (column_name) AS (SELECT unnest(['age', 'sex', 'bmi', 'children', 'smoker', 'region', 'charges'])),
cells AS (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS finite FROM (
        SELECT src_id, unnest(['age', 'bmi', 'children', 'charges']) AS column_name,
            unnest([age, bmi, children, charges]) AS number
        FROM raw_rows
        UNION ALL BY NAME
        SELECT src_id, unnest(['sex', 'smoker', 'region']) AS column_name, unnest([sex, smoker, region]) AS text
        FROM raw_rows
    )
)
SELECT column_name, count(src_id) - count(number) - count(text) AS null_count,
    count(number) - count(finite) AS non_finite_count, count(DISTINCT finite) + count(DISTINCT text) AS distinct_count,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
    max(length(text))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
