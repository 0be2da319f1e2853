SELECT column_name, missing_id, count(*) AS fact_count,
    coalesce(sum(charges) FILTER (isfinite(charges) AND charges > 0), 0) AS total_charges
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS missing_id, charges
    FROM wh_claims ANTI JOIN wh_customers USING (customer_id)
    UNION ALL
    SELECT 'region_id', region_id, charges FROM wh_claims ANTI JOIN wh_regions USING (region_id)
)
GROUP BY ALL
