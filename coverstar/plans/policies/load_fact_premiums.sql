SELECT payment_id, policy_id,
    (SELECT min(region_id) FROM wh_regions WHERE region_name = region AND outcome = 'loaded') AS region_id,
    date_trunc('month', paid_at)::DATE AS paid_month, amount, outcome
FROM (
    SELECT *,
        CASE WHEN policy_id IS NULL THEN 'no_policy_id' WHEN record_id IS NULL THEN 'unknown_policy'
             WHEN amount IS NULL OR amount = 0 THEN 'no_amount' WHEN paid_at IS NULL THEN 'no_time'
             ELSE 'loaded' END AS outcome
    FROM payments LEFT JOIN latest_policies USING (policy_id)
)
