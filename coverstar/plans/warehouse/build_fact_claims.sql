SELECT row_number() OVER (ORDER BY src_id) AS claim_id, src_id,
    dense_rank() OVER (ORDER BY customer_first) AS customer_id,
    dense_rank() OVER (ORDER BY region_first) AS region_id,
    charges, charges_bucket, risk_score, '1.0.0' AS job_version, TIMESTAMP '2026-07-01 06:00:00' AS loaded_at
FROM (
    SELECT *,
        min(src_id) OVER (PARTITION BY age, sex, bmi, smoker, children) AS customer_first,
        min(src_id) OVER (PARTITION BY region) AS region_first
    FROM valid_rows
)
