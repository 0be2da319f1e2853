SELECT *, violations = 0 AS passed FROM (
    SELECT 'policy_id_null' AS check_name, count(*) AS checked_count, count(*) - count(policy_id) AS violations
        FROM claims
    UNION ALL
    SELECT 'claim_amount_null', count(*), count(*) - count(claim_amount) FROM claims
    UNION ALL
    SELECT 'claim_amount_range', count(claim_amount), count(*) FILTER (claim_amount <= 0) FROM claims
    UNION ALL
    SELECT 'date_format', count(claim_date), count(claim_date) - count(service_date) FILTER (date_shape = 'yyyy-MM-dd')
    FROM claims
    UNION ALL
    SELECT 'duplicate_policy', count(*), count(*) - count(DISTINCT (policy_id, updated_at)) FROM clean_records
    UNION ALL
    SELECT 'premium_claim_ratio', count(*),
        count(*) FILTER (premium_total * 10 < claim_total OR premium_total > claim_total * 10)
    FROM policy_totals
)
