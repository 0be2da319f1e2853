SELECT region, (row_number() OVER (PARTITION BY region ORDER BY risk_score DESC, min(src_id)))::INTEGER AS place,
    min(src_id) AS first_src_id, risk_score, count(*) AS row_count, max(charges) AS max_charges
FROM valid_rows
GROUP BY region, age, sex, bmi, smoker, children, risk_score
QUALIFY place <= 100
