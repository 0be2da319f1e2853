WITH days AS (
    SELECT claim_no, paid_on, sum(sum(amount)) OVER (PARTITION BY claim_no ORDER BY paid_on) AS so_far
    FROM payouts
    GROUP BY claim_no, paid_on
),
lows AS (SELECT *, min(so_far) OVER (PARTITION BY claim_no ORDER BY paid_on DESC) AS lowest_since FROM days),
totals AS (
    SELECT claim_no, claim_amount, reported_at, received_at,
        coalesce(arg_max(so_far, paid_on), 0)::DECIMAL(22, 2) AS paid_total,
        min(paid_on) FILTER (claim_amount > 0 AND lowest_since >= claim_amount) AS settled_on
    FROM claims FULL JOIN lows USING (claim_no)
    GROUP BY ALL
)
SELECT claim_no, claim_amount, paid_total,
    CASE WHEN received_at IS NULL THEN 'unknown_claim' WHEN coalesce(claim_amount, 0) <= 0 THEN 'not_payable'
        WHEN paid_total <= 0 THEN 'unpaid' WHEN paid_total < claim_amount THEN 'part_paid'
        WHEN paid_total = claim_amount THEN 'settled' ELSE 'overpaid' END AS status,
    settled_on, (settled_on - reported_at::DATE)::INTEGER AS days_to_settle
FROM totals
