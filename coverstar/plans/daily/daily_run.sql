SELECT region AS region_name, round(avg(charges), 2) AS avg_charges, count(*) AS policy_count,
    row_number() OVER (ORDER BY avg_charges DESC, region) AS report_order
FROM valid_csv_rows JOIN newest_csv_file USING (file_id)
WHERE sex IS NOT NULL AND children IS NOT NULL
GROUP BY region
