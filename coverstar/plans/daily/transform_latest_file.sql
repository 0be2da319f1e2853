SELECT age, sex, bmi, children, smoker, region, charges, bmi_category, age_group, risk_score, charges_bucket,
    '2026-07-01 06:00:00' AS ingestion_timestamp, '1.0.0' AS job_version
FROM valid_csv_rows JOIN newest_csv_file USING (file_id)
