WITH money AS (
    SELECT policy_id, paid_at AS moment, amount AS premium, 0 AS claim FROM payments WHERE amount IS NOT NULL
    UNION ALL
    SELECT policy_id, reported_at, 0, claim_amount FROM claims WHERE claim_amount > 0
),
months AS (
    SELECT region, date_trunc('month', moment)::DATE AS month_start,
        sum(premium)::DECIMAL(22, 2) AS premium_total, sum(claim)::DECIMAL(22, 2) AS claim_total
    FROM money LEFT JOIN latest_policies USING (policy_id)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN premium_total > 0 THEN claim_total::DOUBLE / premium_total::DOUBLE END AS loss_ratio,
    CASE WHEN sum(premium_total) OVER last_year > 0
         THEN (sum(claim_total) OVER last_year)::DOUBLE / (sum(premium_total) OVER last_year)::DOUBLE
             END AS loss_ratio_12m
FROM months
WINDOW last_year AS (PARTITION BY region ORDER BY month_start RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)
