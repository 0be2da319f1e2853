WITH people AS (SELECT *, smoker = 'yes' AS is_smoker FROM valid_rows),
peers AS (SELECT age_group, bmi_category, is_smoker, list(charges ORDER BY charges) AS sorted FROM people GROUP BY ALL),
quartiles AS (SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
              FROM peers)
SELECT src_id, charges, q1, q3,
    CASE WHEN charges > q3 + 3 * (q3 - q1) THEN 'high' WHEN charges < q1 - 3 * (q3 - q1) THEN 'low' END AS side
FROM people JOIN quartiles USING (age_group, bmi_category, is_smoker)
WHERE side IS NOT NULL
