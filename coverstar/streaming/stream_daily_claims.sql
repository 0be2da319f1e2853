SELECT reported_at::DATE AS report_day, lower(trim(claim_type, ' ')) AS claim_type,
    count(*) FILTER (NOT is_late) AS claim_count, sum(if(is_late, 0, claim_amount))::DECIMAL(22, 2) AS claim_total,
    count(*) FILTER (is_late) AS late_count, sum(if(is_late, claim_amount, 0))::DECIMAL(22, 2) AS late_total
FROM (SELECT *, received_at > reported_at + INTERVAL 48 HOUR AS is_late FROM claims)
WHERE reported_at IS NOT NULL AND claim_amount > 0
GROUP BY ALL
