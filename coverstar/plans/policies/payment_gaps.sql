WITH gaps AS (
    SELECT policy_id, lag(day) OVER (PARTITION BY policy_id ORDER BY day) AS last_paid, day AS next_paid,
        (next_paid - last_paid)::INTEGER AS gap_days
    FROM (
        SELECT DISTINCT policy_id, paid_at::DATE AS day FROM payments
        WHERE amount > 0 AND policy_id IS NOT NULL AND paid_at IS NOT NULL
    )
    QUALIFY gap_days > 45
)
SELECT gaps.*, count(claim_no) AS claim_count, coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS claim_total
FROM gaps
LEFT JOIN (SELECT * FROM claims WHERE claim_amount > 0) c
    ON c.policy_id = gaps.policy_id AND reported_at::DATE > last_paid AND reported_at::DATE < next_paid
GROUP BY ALL
