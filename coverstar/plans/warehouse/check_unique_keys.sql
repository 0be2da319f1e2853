SELECT * FROM (
    SELECT 'wh_customers' AS table_name, 'customer_id' AS column_name, customer_id AS id_value,
        NULL::VARCHAR AS name_value, count(*) AS row_count, count(DISTINCT c) AS distinct_rows
    FROM wh_customers c GROUP BY customer_id
    UNION ALL
    SELECT 'wh_regions', 'region_id', region_id, NULL, count(*), count(DISTINCT r) FROM wh_regions r GROUP BY region_id
    UNION ALL
    SELECT 'wh_regions', 'region_name', NULL, region_name, count(*), count(DISTINCT r)
    FROM wh_regions r GROUP BY region_name
    UNION ALL
    SELECT 'wh_claims', 'claim_id', claim_id, NULL, count(*), count(DISTINCT f) FROM wh_claims f GROUP BY claim_id
)
WHERE row_count > 1 OR (id_value IS NULL AND name_value IS NULL)
