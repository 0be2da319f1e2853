WITH paid AS (
    SELECT *, sum(amount) OVER (PARTITION BY claim_no) - claim_amount AS overpaid_by
    FROM payouts JOIN claims USING (claim_no)
    WHERE claim_amount > 0
)
SELECT claim_no, abs(amount) AS payout_amount, count(*) FILTER (amount > 0) AS times_paid,
    count(*) FILTER (amount < 0) AS times_returned, max(paid_on) FILTER (amount > 0) AS last_paid_on,
    least(sum(amount) - payout_amount, overpaid_by)::DECIMAL(22, 2) AS to_recover
FROM paid
WHERE overpaid_by > 0
GROUP BY claim_no, payout_amount, overpaid_by
HAVING times_paid - times_returned > 1
