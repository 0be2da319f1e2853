SELECT src_id, batch_ts, age, sex, bmi, children, smoker, region, charges,
    bmi_category, age_group, risk_score, charges_bucket,
    strftime(batch_ts, '%Y-%m-%d %H:%M:%S') AS ingestion_timestamp, '1.0.0' AS job_version
FROM valid_rows
