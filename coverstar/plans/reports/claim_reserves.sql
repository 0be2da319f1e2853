WITH known AS (
    SELECT date_trunc('month', service_date)::DATE AS service_month, claim_amount,
        date_diff('month', service_date, reported_at::DATE) AS lag,
        date_diff('month', service_date, DATE '2026-06-30')::INTEGER AS age_months
    FROM claims
    WHERE claim_amount > 0 AND reported_at::DATE BETWEEN service_date AND DATE '2026-06-30'
),
growths AS (
    SELECT step,
        sum(claim_amount) FILTER (lag <= step)::DOUBLE / sum(claim_amount) FILTER (lag < step)::DOUBLE AS growth
    FROM range(1, 25) steps(step) JOIN known ON age_months >= step
    GROUP BY step
),
months AS (
    SELECT service_month, age_months, sum(claim_amount)::DECIMAL(22, 2) AS reported_total,
        (SELECT coalesce(product(growth), 1) FROM growths WHERE step > age_months) AS development_factor
    FROM known
    GROUP BY service_month, age_months
)
SELECT *, reported_total::DOUBLE * development_factor AS ultimate_total,
    reported_total::DOUBLE * (development_factor - 1) AS reserve
FROM months
