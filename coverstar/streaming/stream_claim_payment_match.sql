SELECT claim_no, c.policy_id, max(day) AS last_paid, last_paid IS NOT NULL AS paid_up
FROM claims c
LEFT JOIN (SELECT DISTINCT policy_id, paid_at::DATE AS day FROM payments WHERE amount > 0) p
    ON p.policy_id = c.policy_id AND day BETWEEN reported_at::DATE - 35 AND reported_at::DATE
WHERE c.policy_id IS NOT NULL AND reported_at IS NOT NULL
GROUP BY claim_no, c.policy_id
