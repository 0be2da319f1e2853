WITH customers AS (
    SELECT *, coalesce(fault, if(row_number() OVER (
        PARTITION BY fault, customer_id ORDER BY ingestion_ts, age, sex, bmi, smoker, children) > 1,
        'repeated_key', 'loaded')) AS outcome
    FROM (
        SELECT *, CASE WHEN customer_id IS NULL OR age IS NULL OR sex IS NULL OR bmi IS NULL OR isnan(bmi)
            OR smoker IS NULL OR children IS NULL OR ingestion_ts IS NULL THEN 'null_value' END AS fault
        FROM wh_customers
    )
),
keyed_regions AS (
    SELECT *, CASE WHEN region_id IS NULL OR region_name IS NULL THEN 'null_value'
        WHEN row_number() OVER (PARTITION BY region_id ORDER BY region_name NULLS LAST) > 1 THEN 'repeated_key'
        END AS fault
    FROM wh_regions
),
regions AS (
    SELECT *, coalesce(fault, if(row_number() OVER (PARTITION BY fault, region_name ORDER BY region_id) > 1,
        'repeated_name', 'loaded')) AS outcome
    FROM keyed_regions
),
facts AS (
    SELECT *, CASE
        WHEN claim_id IS NULL OR customer_id IS NULL OR region_id IS NULL OR charges IS NULL OR isnan(charges)
            OR job_version IS NULL OR loaded_at IS NULL THEN 'null_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE outcome = 'loaded') THEN 'no_customer'
        WHEN region_id NOT IN (SELECT region_id FROM regions WHERE outcome = 'loaded') THEN 'no_region' END AS fault
    FROM wh_claims
)
SELECT 'dim_customers' AS table_name, customer_id AS row_id, outcome, bmi, NULL::VARCHAR AS region_name,
    NULL::DOUBLE AS charges
FROM customers
UNION ALL
SELECT 'dim_regions', region_id, outcome, NULL, region_name, NULL FROM regions
UNION ALL
SELECT 'fact_claims', claim_id, coalesce(fault, if(row_number() OVER (
    PARTITION BY fault, claim_id ORDER BY loaded_at, customer_id, region_id, charges, job_version) > 1,
    'repeated_key', 'loaded')), NULL, NULL, charges
FROM facts
