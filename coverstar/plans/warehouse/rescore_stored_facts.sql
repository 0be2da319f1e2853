WITH factors AS (
    SELECT * FROM (SELECT DISTINCT customer_id, age, bmi, lower(trim(smoker, ' ')) AS smoker FROM wh_customers)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
scores AS (
    SELECT customer_id,
        round((bmi * 0.3::DOUBLE + if(smoker = 'yes', 50, 0) + age * 0.2::DOUBLE)::VARCHAR::DECIMAL(38, 18), 2)
            ::VARCHAR::DOUBLE AS risk_score
    FROM factors
    WHERE age BETWEEN 1 AND 120 AND isfinite(bmi) AND bmi > 0 AND smoker IS NOT NULL
)
SELECT claim_id, customer_id,
    CASE WHEN charges IS NULL OR NOT isfinite(charges) OR charges <= 0 THEN NULL
         WHEN charges < 5000 THEN 'low' WHEN charges < 15000 THEN 'medium' WHEN charges < 30000 THEN 'high'
         ELSE 'very_high' END AS charges_bucket,
    risk_score, f.job_version AS previous_version,
    if(charges_bucket IS NULL OR risk_score IS NULL, f.job_version, '1.0.0') AS job_version
FROM wh_claims f LEFT JOIN scores USING (customer_id)
