WITH batches AS (
    SELECT batch_ts, count(*) AS row_count, max(last_modified) AS landed_at
    FROM raw_rows LEFT JOIN landed_files USING (file_id)
    GROUP BY batch_ts
)
SELECT batch_ts, row_count,
    greatest(batch_ts::DATE - lag(batch_ts::DATE) OVER (ORDER BY batch_ts) - 1, 0)::INTEGER AS missed_days,
    landed_at, coalesce(landed_at > batch_ts + INTERVAL 1 HOUR, false) AS is_late,
    avg(row_count) OVER (ORDER BY batch_ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
    CASE WHEN row_count < usual_rows / 2 THEN 'low' WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'normal' END AS volume
FROM batches
