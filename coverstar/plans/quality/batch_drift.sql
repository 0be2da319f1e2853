WITH bands AS (
    SELECT batch_ts, unnest(['age_group', 'bmi_category', 'charges_bucket']) AS feature,
        unnest([
            len([cut FOR cut IN [25, 40, 60] IF age >= cut]),
            len([cut FOR cut IN [18.5, 25, 30] IF bmi >= cut]),
            len([cut FOR cut IN [5000, 15000, 30000] IF charges >= cut])]) AS own_band
    FROM valid_rows
),
shares AS (
    SELECT batch_ts, feature, band, (count(*) FILTER (band = own_band) + 0.5::DOUBLE) / (count(*) + 2) AS p
    FROM (SELECT *, unnest(range(4)) AS band FROM bands)
    GROUP BY batch_ts, feature, band
)
SELECT batch_ts, feature, previous_ts, sum((p - q) * ln(p / q)) AS psi, psi > 0.1 AS drifted
FROM (
    SELECT *, lag(batch_ts) OVER in_time AS previous_ts, lag(p) OVER in_time AS q
    FROM shares
    WINDOW in_time AS (PARTITION BY feature, band ORDER BY batch_ts)
)
WHERE previous_ts IS NOT NULL
GROUP BY batch_ts, feature, previous_ts
