SELECT claim_no, first_value(claim_no) OVER bill AS first_claim_no, (row_number() OVER bill - 1)::INTEGER AS repeat_no,
    policy_id, service_date, claim_amount
FROM claims
WHERE policy_id IS NOT NULL AND claim_amount > 0 AND service_date IS NOT NULL
WINDOW bill AS (
    PARTITION BY policy_id, service_date, claim_amount, lower(trim(claim_type, ' '))
    ORDER BY reported_at NULLS LAST, claim_no)
QUALIFY repeat_no > 0
