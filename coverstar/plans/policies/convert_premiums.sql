SELECT payment_id, p.currency, rate_date, if(p.currency = 'USD', 1, r.rate) AS rate,
    amount::DOUBLE * if(p.currency = 'USD', 1, r.rate) AS billed_amount
FROM (SELECT * REPLACE (upper(trim(currency, ' ')) AS currency) FROM payments) p
LEFT JOIN (SELECT * FROM daily_rates WHERE currency <> 'USD') r
    ON p.currency = r.currency AND rate_date <= paid_at::DATE
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY rate_date DESC) = 1
