SELECT src_id, batch_ts, age, sex, bmi, children, smoker, region, charges,
    concat_ws(',',
        CASE WHEN age IS NULL THEN 'age_missing' END,
        CASE WHEN bmi IS NULL OR isnan(bmi) THEN 'bmi_missing' END,
        CASE WHEN charges IS NULL OR isnan(charges) THEN 'charges_missing' END,
        CASE WHEN smoker IS NULL THEN 'smoker_missing' END,
        CASE WHEN region IS NULL THEN 'region_missing' END,
        CASE WHEN age NOT BETWEEN 1 AND 120 THEN 'age_range' END,
        CASE WHEN bmi <= 0 OR isinf(bmi) THEN 'bmi_range' END,
        CASE WHEN charges <= 0 OR isinf(charges) THEN 'charges_range' END) AS broken_rules
FROM raw_rows
WHERE broken_rules <> ''
