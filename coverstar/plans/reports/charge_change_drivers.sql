WITH numbered AS (
    SELECT *, smoker = 'yes' AS smokes, dense_rank() OVER (ORDER BY batch_ts) AS batch_no FROM valid_rows
),
regions_before AS (SELECT batch_no + 1 AS batch_no, region, avg(charges) AS avg_before FROM numbered GROUP BY ALL),
cells_before AS (
    SELECT batch_no + 1 AS batch_no, region, age_group, bmi_category, smokes, avg(charges) AS price
    FROM numbered
    GROUP BY ALL
)
SELECT batch_ts, region, avg_before, avg(charges) AS avg_after,
    avg(coalesce(price, charges)) / avg_before AS mix_factor,
    avg(charges) / avg(coalesce(price, charges)) AS price_factor, count(*) - count(price) AS unmatched_rows
FROM numbered JOIN regions_before USING (batch_no, region)
    LEFT JOIN cells_before USING (batch_no, region, age_group, bmi_category, smokes)
GROUP BY batch_ts, region, avg_before
