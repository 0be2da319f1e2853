SELECT policy_id, updated_at, count(*) AS record_count,
    count(DISTINCT (status, start_date, end_date, renews_policy_id, age, sex, bmi, children, smoker, region, charges))
        AS variant_count,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM clean_records
GROUP BY policy_id, updated_at
HAVING count(*) > 1
