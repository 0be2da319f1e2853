SELECT lower(trim(region, ' ')) AS region_name, count(*) FILTER (is_valid) AS policy_count,
    count(*) FILTER (NOT is_valid) AS dropped_count, avg(charges) FILTER (is_valid) AS avg_charges,
    max(batch_ts) AS latest_batch_ts
FROM checked_rows
GROUP BY region_name
