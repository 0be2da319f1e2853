SELECT claim_no, policy_id, service_date, claim_amount,
    CASE WHEN policy_id IS NULL THEN 'no_policy_id' WHEN claim_amount IS NULL THEN 'no_amount'
         WHEN claim_amount <= 0 THEN 'bad_amount' WHEN service_date IS NULL THEN 'bad_date'
         ELSE 'accepted' END AS outcome
FROM claims
