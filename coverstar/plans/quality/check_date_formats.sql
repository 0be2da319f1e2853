SELECT CASE WHEN coalesce(date_text, '') = '' THEN 'missing' WHEN service_date IS NULL THEN 'unreadable'
            ELSE date_shape END AS date_form,
    count(*) AS claim_count, count(*) / (SELECT count(*) FROM claims) AS claim_share,
    min(service_date) AS first_date, max(service_date) AS last_date
FROM claims
GROUP BY date_form
