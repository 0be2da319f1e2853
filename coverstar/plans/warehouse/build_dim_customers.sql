SELECT row_number() OVER (ORDER BY min(src_id)) AS customer_id,
    age, age_group, sex, bmi, bmi_category, smoker, children, min(batch_ts) AS ingestion_ts
FROM valid_rows
GROUP BY age, age_group, sex, bmi, bmi_category, smoker, children
