SELECT
    (SELECT count(*) FROM wh_customers) AS customer_rows,
    (SELECT count(*) FROM wh_regions) AS region_rows,
    (SELECT count(*) FROM wh_claims) AS fact_rows,
    (SELECT count(*) FROM wh_claims ANTI JOIN wh_customers USING (customer_id)) AS customer_orphans,
    (SELECT count(*) FROM wh_claims ANTI JOIN wh_regions USING (region_id)) AS region_orphans,
    (SELECT count(*) FROM (SELECT DISTINCT age, sex, bmi, smoker, children FROM wh_customers)) AS distinct_customers,
    (SELECT count(DISTINCT region_name) FROM wh_regions) AS distinct_regions,
    (SELECT min(charges) FROM wh_claims WHERE NOT isnan(charges)) AS min_charges
