WITH transformed AS (SELECT * FROM valid_csv_rows JOIN newest_csv_file USING (file_id))
SELECT 'ingest' AS stage, 1 AS attempts, count(*) AS rows_out, NULL::DOUBLE AS total_charges
FROM raw_lines JOIN csv_files USING (file_id)
UNION ALL
SELECT 'transform', 1, count(*), sum(charges) FROM transformed
UNION ALL
SELECT 'load', 2, count(*), sum(charges) FROM transformed WHERE sex IS NOT NULL AND children IS NOT NULL
