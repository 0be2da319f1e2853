SELECT *, lag(upper_share) OVER (PARTITION BY region ORDER BY batch_ts) AS previous_upper_share
FROM (
    SELECT batch_ts, region,
        count(*) FILTER (charges_bucket = 'low') AS low_count,
        count(*) FILTER (charges_bucket = 'medium') AS medium_count,
        count(*) FILTER (charges_bucket = 'high') AS high_count,
        count(*) FILTER (charges_bucket = 'very_high') AS very_high_count,
        (high_count + very_high_count) / count(*) AS upper_share
    FROM valid_rows
    GROUP BY batch_ts, region
)
