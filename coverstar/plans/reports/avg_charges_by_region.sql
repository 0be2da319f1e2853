SELECT region_name, round(avg(charges) FILTER (isfinite(charges)), 2) AS avg_charges, count(*) AS policy_count,
    row_number() OVER (ORDER BY avg_charges DESC NULLS LAST, region_name NULLS LAST) AS report_order
FROM wh_claims JOIN wh_regions USING (region_id)
GROUP BY region_name
