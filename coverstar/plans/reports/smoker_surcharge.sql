SELECT age_group, bmi_category, count(smokers) AS smoker_count, count(others) AS other_count,
    avg(smokers) AS smoker_avg, avg(others) AS other_avg, smoker_avg / other_avg AS surcharge_ratio,
    sqrt(var_samp(smokers) / smoker_count + var_samp(others) / other_count) AS std_error
FROM (
    SELECT *, CASE smoker WHEN 'yes' THEN charges END AS smokers, CASE smoker WHEN 'no' THEN charges END AS others
    FROM valid_rows
    WHERE smoker IN ('yes', 'no')
)
GROUP BY age_group, bmi_category
