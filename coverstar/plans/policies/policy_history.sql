WITH states AS (
    SELECT *, (status, smoker, region, charges) AS state FROM clean_records
    WHERE updated_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY policy_id, updated_at)
),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_id ORDER BY updated_at)
)
SELECT policy_id, (row_number() OVER in_time)::INTEGER AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current, status, smoker, region, charges
FROM changes
WINDOW in_time AS (PARTITION BY policy_id ORDER BY updated_at)
