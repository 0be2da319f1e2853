SELECT *, (sum(claim_total) OVER (PARTITION BY service_month ORDER BY lag_months))::DECIMAL(32, 2) AS running_total
FROM (
    SELECT date_trunc('month', service_date)::DATE AS service_month,
        date_diff('month', service_month, date_trunc('month', reported_at)::DATE)::INTEGER AS lag_months,
        count(*) AS claim_count, sum(claim_amount)::DECIMAL(22, 2) AS claim_total
    FROM claims
    WHERE claim_amount > 0 AND reported_at::DATE >= service_date
    GROUP BY ALL
)
