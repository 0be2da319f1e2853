WITH RECURSIVE traced (policy_id, first_policy_id, renewal_count, outcome) AS (
    SELECT policy_id, policy_id, 0, if(renews_policy_id IS NULL, 'complete', 'broken')
    FROM latest_policies p ANTI JOIN latest_policies parent ON parent.policy_id = p.renews_policy_id
    UNION ALL
    SELECT p.policy_id, first_policy_id, renewal_count + 1, outcome
    FROM traced JOIN latest_policies p ON p.renews_policy_id = traced.policy_id
)
SELECT policy_id, first_policy_id, renewal_count, coalesce(outcome, 'loop') AS outcome
FROM latest_policies LEFT JOIN traced USING (policy_id)
