SELECT region_name,
    CASE WHEN age < 25 THEN 'young adult' WHEN age < 40 THEN 'adult' WHEN age < 60 THEN 'middle_aged'
         ELSE 'senior' END AS age_group,
    CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal' WHEN bmi < 30 THEN 'overweight'
         ELSE 'obese' END AS bmi_category,
    smoker, count(*) AS policy_count, count(DISTINCT customer_id) AS customer_count,
    sum(charges) AS total_charges, avg(charges) AS avg_charges
FROM wh_claims JOIN wh_customers USING (customer_id) JOIN wh_regions USING (region_id)
WHERE age BETWEEN 1 AND 120 AND isfinite(bmi) AND bmi > 0 AND isfinite(charges) AND charges > 0
    AND smoker IS NOT NULL AND region_name IS NOT NULL
GROUP BY CUBE (region_name, age_group, bmi_category, smoker)
HAVING count(*) > 0
