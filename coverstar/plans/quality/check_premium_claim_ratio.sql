SELECT *, premium_total::DOUBLE / claim_total::DOUBLE AS ratio,
    CASE WHEN premium_total * 10 < claim_total THEN 'too_low' WHEN premium_total > claim_total * 10 THEN 'too_high' END
        AS verdict
FROM policy_totals
WHERE verdict IS NOT NULL
