SELECT region, date_trunc('month', day)::DATE AS month_start, count(DISTINCT policy_id) AS policy_count,
    count(*) AS covered_days, sum(charges / 365) AS earned_premium
FROM (
    SELECT *, unnest(generate_series(start_date, least(end_date, DATE '2026-06-30'), INTERVAL 1 DAY)) AS day
    FROM latest_policies
    WHERE end_date IS NOT NULL AND isfinite(charges) AND charges > 0 AND status IS DISTINCT FROM 'deleted'
)
GROUP BY ALL
