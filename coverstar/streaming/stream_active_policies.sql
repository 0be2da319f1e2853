SELECT region, count(*) AS policy_count, count(*) FILTER (smoker = 'yes') AS smoker_count,
    coalesce(sum(charges) FILTER (isfinite(charges) AND charges > 0), 0) AS yearly_premium
FROM latest_policies
WHERE status = 'active'
GROUP BY region
