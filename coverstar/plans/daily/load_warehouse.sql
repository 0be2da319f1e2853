WITH objects AS (
    SELECT *, regexp_replace(object_key, '[^/]*$', '') AS folder
    FROM landed_files
    WHERE ends_with(object_key, '.parquet')
),
batch AS (
    SELECT *,
        min(src_id) OVER (PARTITION BY age, sex, bmi, smoker, children) AS customer_first,
        min(src_id) OVER (PARTITION BY region) AS region_first
    FROM valid_rows JOIN objects USING (file_id)
    WHERE folder = (SELECT folder FROM objects ORDER BY last_modified DESC, file_id DESC LIMIT 1)
        AND sex IS NOT NULL AND children IS NOT NULL
)
SELECT row_number() OVER (ORDER BY src_id) AS claim_id,
    dense_rank() OVER (ORDER BY customer_first) AS customer_id,
    dense_rank() OVER (ORDER BY region_first) AS region_id,
    charges, charges_bucket, risk_score, '1.0.0' AS job_version, TIMESTAMP '2026-07-01 06:00:00' AS loaded_at,
    age, age_group, sex, bmi, bmi_category, smoker, children, loaded_at AS ingestion_ts, region AS region_name
FROM batch
