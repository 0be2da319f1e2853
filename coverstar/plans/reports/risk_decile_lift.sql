SELECT decile, count(*) AS row_count, min(risk_score) AS min_score, max(risk_score) AS max_score,
    avg(charges) AS avg_charges, avg(charges) / (SELECT avg(charges) FROM valid_rows) AS lift
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY risk_score, src_id) - 1) // count(*) OVER () + 1)::INTEGER AS decile
    FROM valid_rows
)
GROUP BY decile
