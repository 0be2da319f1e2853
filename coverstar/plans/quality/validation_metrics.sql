SELECT batch_ts, count(*) AS rows_in, count(*) FILTER (is_valid) AS rows_valid,
    count(*) FILTER (NOT is_valid) AS rows_dropped,
    count(*) FILTER (
        age IS NULL OR bmi IS NULL OR charges IS NULL OR smoker IS NULL OR region IS NULL
            OR isnan(bmi) OR isnan(charges)
    ) AS dropped_missing,
    rows_dropped - dropped_missing AS dropped_range, rows_dropped / rows_in AS dropped_share
FROM checked_rows
GROUP BY batch_ts
