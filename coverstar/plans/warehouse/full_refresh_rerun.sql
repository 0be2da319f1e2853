WITH loadable AS (SELECT * FROM valid_rows WHERE sex IS NOT NULL AND children IS NOT NULL),
sizes (table_name, row_count) AS (
    SELECT 'dim_customers', count(DISTINCT (age, sex, bmi, smoker, children)) FROM loadable
    UNION ALL SELECT 'dim_regions', count(DISTINCT region) FROM loadable
    UNION ALL SELECT 'fact_claims', count(*) FROM loadable
)
SELECT unnest([1, 2]) AS refresh_no, table_name, row_count, nullif(row_count, 0) AS max_id FROM sizes
UNION ALL SELECT 0, 'dim_customers', count(*), max(customer_id) FROM wh_customers
UNION ALL SELECT 0, 'dim_regions', count(*), max(region_id) FROM wh_regions
UNION ALL SELECT 0, 'fact_claims', count(*), max(claim_id) FROM wh_claims
