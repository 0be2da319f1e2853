WITH batches AS (SELECT batch_ts, row_number() OVER (ORDER BY batch_ts) AS batch_no FROM valid_rows GROUP BY batch_ts),
customers AS (
    SELECT batch_no, {age: age, sex: sex, bmi: bmi, smoker: smoker, children: children} AS person,
        list((region, charges) ORDER BY region, charges) AS content
    FROM valid_rows JOIN batches USING (batch_ts)
    GROUP BY ALL
)
SELECT batch_ts, unnest(coalesce(later.person, earlier.person)),
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(len(earlier.content), 0) AS rows_before, coalesce(len(later.content), 0) AS rows_after
FROM customers earlier
FULL JOIN customers later ON later.batch_no = earlier.batch_no + 1 AND later.person IS NOT DISTINCT FROM earlier.person
JOIN batches ON batches.batch_no = coalesce(later.batch_no, earlier.batch_no + 1)
WHERE batches.batch_no > 1 AND later.content IS DISTINCT FROM earlier.content
