WITH RECURSIVE paid_by AS (SELECT DISTINCT policy_id, payer_id FROM payments WHERE policy_id IS NOT NULL),
-- The smallest id spreads from policy to payer to policy until no label improves.
labels (policy_id, household_id) USING KEY (policy_id) AS (
    SELECT DISTINCT policy_id, policy_id FROM paid_by
    UNION ALL
    SELECT policy_id, min(offered)
    FROM (SELECT payer_id, min(household_id) AS offered FROM labels JOIN paid_by USING (policy_id) GROUP BY payer_id)
    JOIN paid_by USING (payer_id)
    JOIN recurring.labels known USING (policy_id)
    WHERE offered < known.household_id
    GROUP BY policy_id
)
SELECT *, count(*) OVER (PARTITION BY household_id) AS household_size FROM labels
