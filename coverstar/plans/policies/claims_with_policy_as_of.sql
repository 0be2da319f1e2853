SELECT claim_no, c.policy_id, service_date, record_id,
    coalesce(status IS DISTINCT FROM 'deleted' AND service_date BETWEEN start_date AND end_date, false) AS covered
FROM claims c LEFT JOIN clean_records r ON c.policy_id = r.policy_id AND updated_at::DATE <= service_date
QUALIFY row_number() OVER (PARTITION BY claim_no ORDER BY updated_at DESC, record_id DESC) = 1
