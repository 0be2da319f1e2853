SELECT claim_id, region_name, age, sex, bmi, charges, loaded_at
FROM wh_claims JOIN wh_customers USING (customer_id) JOIN wh_regions USING (region_id)
WHERE smoker = 'yes' AND region_name IN ('southeast', 'southwest')
