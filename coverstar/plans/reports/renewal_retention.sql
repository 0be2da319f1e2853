WITH policies AS (
    SELECT * FROM latest_policies WHERE status IS DISTINCT FROM 'deleted'
),
ended AS (
    SELECT old.region, old.end_date, old.charges, renewal.policy_id AS renewal_id, renewal.charges AS new_charges,
        isfinite(old.charges) AND old.charges > 0 AND isfinite(new_charges) AND new_charges > 0 AS is_comparable
    FROM policies old
    LEFT JOIN policies renewal ON renewal.renews_policy_id = old.policy_id AND renewal.policy_id <> old.policy_id
    WHERE old.end_date < DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY old.policy_id ORDER BY renewal.policy_id) = 1
)
SELECT region, date_trunc('month', end_date)::DATE AS end_month, count(*) AS ended_count,
    count(renewal_id) AS renewed_count, renewed_count / ended_count AS retention_rate,
    sum(new_charges) FILTER (is_comparable) / sum(charges) FILTER (is_comparable) AS premium_ratio
FROM ended
GROUP BY region, end_month
