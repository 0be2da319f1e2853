SELECT *, row_number() OVER ranking AS place,
    sum(total_charges) OVER ranking / sum(total_charges) OVER () AS running_share
FROM (
    SELECT customer_id, count(*) AS fact_count, sum(charges) AS total_charges
    FROM wh_claims
    WHERE customer_id IS NOT NULL AND isfinite(charges) AND charges > 0
    GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY total_charges DESC, customer_id)
