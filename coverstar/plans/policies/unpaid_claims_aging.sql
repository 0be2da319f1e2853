WITH balances AS (
    SELECT lower(trim(claim_type, ' ')) AS claim_type, DATE '2026-06-30' - reported_at::DATE AS days,
        claim_amount - (SELECT greatest(sum(amount), 0) FROM payouts
                        WHERE claim_no = c.claim_no AND paid_on <= DATE '2026-06-30') AS unpaid
    FROM claims c
)
SELECT claim_type,
    CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
        WHEN days <= 180 THEN '91-180' ELSE '181+' END AS waiting_band,
    count(*) AS claim_count, sum(unpaid)::DECIMAL(22, 2) AS unpaid_total
FROM balances
WHERE days >= 0 AND unpaid > 0
GROUP BY ALL
