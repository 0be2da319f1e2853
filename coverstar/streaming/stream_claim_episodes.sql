WITH marked AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY policy_id ORDER BY reported_at) + INTERVAL 336 HOUR
        AS follows_pause
    FROM claims
    WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL AND claim_amount > 0
)
SELECT policy_id, min(reported_at) AS first_reported, max(reported_at) AS last_reported, count(*) AS claim_count,
    sum(claim_amount)::DECIMAL(22, 2) AS claim_total
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY policy_id ORDER BY reported_at) AS episode FROM marked
)
GROUP BY policy_id, episode
