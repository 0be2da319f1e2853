SELECT region, smoker = 'yes' AS is_smoker, count(*) AS row_count,
    quantile_cont(charges, 0.25) AS p25, quantile_cont(charges, 0.5) AS p50, quantile_cont(charges, 0.75) AS p75,
    quantile_cont(charges, 0.9) AS p90, quantile_cont(charges, 0.99) AS p99
FROM valid_rows
GROUP BY ALL
