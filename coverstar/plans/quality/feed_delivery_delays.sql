WITH deliveries AS (
    SELECT 'claim_reports' AS feed, claim_no AS id, reported_at AS happened_at, received_at FROM claim_reports
    UNION ALL
    SELECT 'premium_payments', payment_id, paid_at, received_at FROM premium_payments
),
events AS (
    SELECT feed, id, date_trunc('month', received_at)::DATE AS received_month,
        (epoch_us(received_at) - epoch_us(happened_at)) / 1e6 / 3600 AS hours, count(*) - 1 AS repeats
    FROM deliveries
    GROUP BY ALL
)
SELECT feed, received_month, count(*) AS event_count, sum(repeats)::BIGINT AS repeat_count,
    avg((hours > 48)::INTEGER) AS late_share, quantile_cont(hours, 0.5) AS p50_hours,
    quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours
FROM events
GROUP BY feed, received_month
