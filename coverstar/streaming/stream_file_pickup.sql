SELECT file_id, charges_bucket, count(*) AS stored_rows, sum(charges) AS total_charges,
    max(risk_score) AS max_risk_score
FROM valid_csv_rows
GROUP BY ALL
