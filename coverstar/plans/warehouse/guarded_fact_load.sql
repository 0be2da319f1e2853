SELECT *, if(unresolved_rows > 0, 'aborted', 'published') AS outcome,
    if(unresolved_rows > 0, 0, valid_rows) AS stored_rows
FROM (
    SELECT batch_ts, count(*) FILTER (is_valid) AS valid_rows,
        count(*) FILTER (is_valid AND region_name IS NULL) AS unresolved_rows
    FROM checked_rows
    LEFT JOIN (SELECT DISTINCT region_name FROM wh_regions WHERE region_id IS NOT NULL)
        ON region_name = lower(trim(region, ' '))
    GROUP BY batch_ts
)
