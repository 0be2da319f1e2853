WITH incoming AS (SELECT *, (age, sex, bmi, smoker, children) AS person FROM valid_rows),
customers AS (
    SELECT person, min(src_id) AS first_src_id, min(customer_id) AS known_id
    FROM incoming LEFT JOIN wh_customers c ON person IS NOT DISTINCT FROM (c.age, c.sex, c.bmi, c.smoker, c.children)
    GROUP BY person
),
customer_ids AS (
    SELECT person, coalesce(known_id, row_number() OVER (PARTITION BY known_id ORDER BY first_src_id) + (
        SELECT coalesce(max(customer_id), 0) FROM (FROM wh_customers UNION ALL BY NAME FROM wh_claims))) AS customer_id
    FROM customers
),
regions AS (
    SELECT region, min(src_id) AS first_src_id, min(region_id) AS known_id
    FROM incoming LEFT JOIN wh_regions ON region = region_name
    GROUP BY region
),
region_ids AS (
    SELECT region, coalesce(known_id, row_number() OVER (PARTITION BY known_id ORDER BY first_src_id) + (
        SELECT coalesce(max(region_id), 0) FROM (FROM wh_regions UNION ALL BY NAME FROM wh_claims))) AS region_id
    FROM regions
)
SELECT (SELECT coalesce(max(claim_id), 0) FROM wh_claims) + row_number() OVER (ORDER BY src_id) AS claim_id,
    src_id, customer_id, region_id, charges
FROM incoming i JOIN region_ids USING (region) JOIN customer_ids c ON i.person IS NOT DISTINCT FROM c.person
