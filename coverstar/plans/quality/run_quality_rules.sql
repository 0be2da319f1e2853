WITH cells AS (
    SELECT batch_ts, true AS is_number, unnest(['age', 'bmi', 'children', 'charges']) AS column_name,
        unnest([if(isnan(value), NULL, value) FOR value IN [age, bmi, children, charges]]) AS number
    FROM raw_rows
    UNION ALL BY NAME
    SELECT batch_ts, false AS is_number, unnest(['sex', 'smoker', 'region']) AS column_name,
        unnest([sex, smoker, region]) AS text
    FROM raw_rows
),
trials AS (
    SELECT batch_ts, rule_id, number IS NOT NULL OR text IS NOT NULL AS present,
        kind = 'not_null' OR present AS checked,
        CASE kind
            WHEN 'not_null' THEN present
            WHEN 'in_set' THEN coalesce(list_contains(allowed, lower(trim(text, ' '))), false)
            ELSE coalesce(number, length(text))
                BETWEEN if(NOT isnan(min_value), min_value, '-Inf') AND if(NOT isnan(max_value), max_value, 'Inf')
        END AS passes
    FROM cells JOIN quality_rules USING (column_name)
    WHERE kind = 'not_null' OR if(is_number, kind = 'between', kind IN ('length', 'in_set'))
),
counts AS (
    SELECT batch_ts, rule_id, count(*) FILTER (checked) AS checked_rows,
        count(*) FILTER (checked AND NOT passes) AS failed_rows
    FROM trials
    GROUP BY ALL
)
SELECT batch_ts, rule_id, checked_rows, failed_rows,
    CASE WHEN checked_rows IS NULL THEN 'skipped'
         WHEN checked_rows = 0 THEN 'pass'
         WHEN (checked_rows - failed_rows) / checked_rows >= if(NOT isnan(min_share), min_share, 1) THEN 'pass'
         ELSE 'fail' END AS verdict
FROM (SELECT *, unnest((SELECT list(DISTINCT batch_ts) FROM raw_rows)) AS batch_ts FROM quality_rules)
LEFT JOIN counts USING (batch_ts, rule_id)
