WITH factors AS (
    SELECT src_id, unnest(['age', 'bmi', 'charges', 'children', 'smoker']) AS name,
        unnest([age, bmi, charges, children, (smoker = 'yes')::DOUBLE]) AS value
    FROM valid_rows
),
pairs AS (
    SELECT a.name AS factor_a, b.name AS factor_b, regr_count(a.value, b.value)::BIGINT AS pair_count,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM factors a JOIN factors b ON a.src_id = b.src_id AND a.name < b.name
    GROUP BY ALL
),
names (name) AS (SELECT unnest(['age', 'bmi', 'charges', 'children', 'smoker']))
SELECT factor_a, factor_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT a.name AS factor_a, b.name AS factor_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN pairs USING (factor_a, factor_b)
