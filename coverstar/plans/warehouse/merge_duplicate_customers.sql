WITH people AS (
    SELECT * FROM (
        SELECT DISTINCT customer_id, age, lower(trim(sex, ' ')) AS sex, bmi, lower(trim(smoker, ' ')) AS smoker,
            children
        FROM wh_customers
        WHERE customer_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT customer_id, min(customer_id) OVER (PARTITION BY age, sex, bmi, smoker, children) AS survivor_id,
    (SELECT count(*) FROM wh_claims f WHERE f.customer_id = people.customer_id) AS facts_moved
FROM people
QUALIFY customer_id <> survivor_id
