WITH covered AS (
    SELECT policy_id, status, region, start_date, least(end_date, DATE '2026-06-30') AS last_day
    FROM latest_policies
    WHERE status IS DISTINCT FROM 'deleted' AND isfinite(charges) AND charges > 0 AND end_date IS NOT NULL
),
days AS (
    SELECT *, unnest(generate_series(start_date::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
    FROM covered
),
prices AS (
    SELECT policy_id, coalesce(updated_at::DATE, DATE '0001-01-01') AS since, charges / 365 AS price
    FROM clean_records
    WHERE isfinite(charges) AND charges > 0
    QUALIFY row_number() OVER (PARTITION BY policy_id, since ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
),
first_prices AS (SELECT policy_id, arg_min(price, since) AS first_price FROM prices GROUP BY policy_id),
earned AS (
    SELECT d.policy_id, status, region, sum(coalesce(price, first_price)) AS earned_premium,
        arg_max(coalesce(price, first_price), day) AS last_price
    FROM days d JOIN first_prices USING (policy_id)
        ASOF LEFT JOIN prices p ON d.policy_id = p.policy_id AND day >= since
    GROUP BY ALL
),
balances AS (
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM payments
        WHERE policy_id = e.policy_id AND paid_at::DATE <= DATE '2026-06-30')::DECIMAL(22, 2) AS paid_total
    FROM earned e
)
SELECT policy_id, status, region, earned_premium, paid_total,
    earned_premium - paid_total::DOUBLE AS arrears, arrears / last_price AS days_behind
FROM balances
WHERE round(days_behind, 6) > 45
