WITH incoming AS (
    SELECT age, sex, bmi, smoker, children, (age, sex, bmi, smoker, children) AS person,
        min(src_id) AS first_src_id, max(batch_ts) AS seen_at
    FROM valid_rows
    GROUP BY age, sex, bmi, smoker, children
),
standing AS (SELECT *, (age, sex, bmi, smoker, children) AS person FROM wh_customers)
SELECT s.* EXCLUDE (person, ingestion_ts), coalesce(seen_at, ingestion_ts) AS ingestion_ts,
    if(seen_at IS NULL, 'kept', 'updated') AS change_kind
FROM standing s LEFT JOIN incoming i ON s.person IS NOT DISTINCT FROM i.person
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM wh_customers) + row_number() OVER (ORDER BY first_src_id),
    age, sex, bmi, smoker, children, seen_at, 'inserted'
FROM incoming i ANTI JOIN standing s ON s.person IS NOT DISTINCT FROM i.person
