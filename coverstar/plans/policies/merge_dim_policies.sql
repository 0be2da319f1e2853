SELECT policy_id, record_id, updated_at, status, start_date, end_date, renews_policy_id,
    age, sex, bmi, children, smoker, region, charges
FROM latest_policies
WHERE status IS DISTINCT FROM 'deleted'
