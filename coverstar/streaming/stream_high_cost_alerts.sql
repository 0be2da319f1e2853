SELECT policy_id, year(reported_at)::INTEGER AS claim_year, claim_no, received_at,
    count(*) OVER so_far AS claim_count, (sum(claim_amount) OVER so_far)::DECIMAL(22, 2) AS running_total
FROM claims
WHERE policy_id IS NOT NULL AND reported_at IS NOT NULL AND claim_amount > 0
WINDOW so_far AS (PARTITION BY policy_id, year(reported_at) ORDER BY received_at, claim_no)
QUALIFY running_total >= 30000 AND running_total - claim_amount < 30000
