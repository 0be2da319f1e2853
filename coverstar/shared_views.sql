-- Named subqueries that the SQL statement of every job may use.
WITH
csv_files AS (
    SELECT * FROM landed_files WHERE ends_with(object_key, '.csv')
),
newest_csv_file AS (
    SELECT file_id FROM csv_files ORDER BY last_modified DESC, file_id DESC LIMIT 1
),
filled_lines AS (
    SELECT file_id, line_id, line, row_number() OVER (PARTITION BY file_id ORDER BY line_id) = 1 AS is_header
    FROM raw_lines JOIN csv_files USING (file_id)
    WHERE trim(line, ' ' || chr(9)) <> ''
),
csv_fields AS (
    SELECT file_id, line_id, line,
        [nullif(regexp_replace(trim(field, ' ' || chr(9)), '^"(.*)"$', '\1'), '')
         FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)] AS texts,
        [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END FOR t IN texts] AS integers,
        [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
              THEN TRY_CAST(t AS DOUBLE) END FOR t IN texts] AS doubles
    FROM filled_lines
    WHERE NOT is_header
),
csv_rows AS (
    SELECT file_id, line_id, integers[1] AS age, texts[2] AS sex, doubles[3] AS bmi, integers[4] AS children,
        texts[5] AS smoker, texts[6] AS region, doubles[7] AS charges,
        CASE WHEN len(texts) <> 7
            OR list_count([texts[1], texts[3], texts[4], texts[7]]) <> list_count([age, bmi, children, charges])
        THEN line END AS corrupt_line
    FROM csv_fields
),
-- The rows of the CSV files and the typed rows pass through the same rules.
checked_extract_rows AS NOT MATERIALIZED (
    SELECT *, coalesce(
        age BETWEEN 1 AND 120 AND isfinite(bmi) AND bmi > 0 AND isfinite(charges) AND charges > 0
        AND smoker IS NOT NULL AND region IS NOT NULL, false) AS is_valid
    FROM (SELECT 'csv' AS origin, * FROM csv_rows UNION ALL BY NAME SELECT 'typed' AS origin, * FROM raw_rows)
),
enriched_extract_rows AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal' WHEN bmi < 30 THEN 'overweight'
             ELSE 'obese' END AS bmi_category,
        CASE WHEN age < 25 THEN 'young adult' WHEN age < 40 THEN 'adult' WHEN age < 60 THEN 'middle_aged'
             ELSE 'senior' END AS age_group,
        -- Rounding goes by the number's shortest decimal text, so 13.405 becomes 13.41.
        round((bmi * 0.3::DOUBLE + if(smoker = 'yes', 50, 0) + age * 0.2::DOUBLE)::VARCHAR::DECIMAL(38, 18), 2)
            ::VARCHAR::DOUBLE AS risk_score,
        CASE WHEN charges < 5000 THEN 'low' WHEN charges < 15000 THEN 'medium' WHEN charges < 30000 THEN 'high'
             ELSE 'very_high' END AS charges_bucket
    FROM (
        SELECT * REPLACE (
            lower(trim(sex, ' ')) AS sex, lower(trim(smoker, ' ')) AS smoker, lower(trim(region, ' ')) AS region)
        FROM checked_extract_rows
        WHERE is_valid
    )
),
checked_rows AS (
    SELECT * FROM checked_extract_rows WHERE origin = 'typed'
),
valid_rows AS (
    SELECT * FROM enriched_extract_rows WHERE origin = 'typed'
),
valid_csv_rows AS (
    SELECT * FROM enriched_extract_rows WHERE origin = 'csv'
),
clean_records AS (
    SELECT * REPLACE (
        lower(trim(status, ' ')) AS status, lower(trim(sex, ' ')) AS sex,
        lower(trim(smoker, ' ')) AS smoker, lower(trim(region, ' ')) AS region)
    FROM policy_records
    WHERE policy_id IS NOT NULL
),
latest_policies AS (
    SELECT * FROM clean_records
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
),
payments AS (
    SELECT DISTINCT * FROM premium_payments
),
payouts AS (
    SELECT DISTINCT * FROM claim_payouts WHERE amount IS NOT NULL AND paid_on IS NOT NULL
),
claims AS (
    SELECT *, trim(claim_date, ' ') AS date_text,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
             WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'MM/dd/yyyy'
             WHEN regexp_full_match(date_text, '[0-9]{8}') THEN 'yyyyMMdd' END AS date_shape,
        CASE WHEN date_shape IS NOT NULL AND year(try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d'])) > 0
             THEN try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d'])::DATE END AS service_date
    FROM (SELECT DISTINCT * FROM claim_reports)
),
policy_totals AS (
    SELECT policy_id,
        (SELECT coalesce(sum(amount), 0) FROM payments WHERE policy_id = c.policy_id)::DECIMAL(22, 2) AS premium_total,
        sum(claim_amount)::DECIMAL(22, 2) AS claim_total
    FROM claims c
    WHERE claim_amount > 0 AND policy_id IS NOT NULL
    GROUP BY policy_id
),
rate_bodies AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM rate_responses
),
daily_rates AS (
    SELECT TRY_CAST(body ->> '$.date' AS DATE) AS rate_date, upper(trim(entry.key, ' ')) AS currency,
        TRY_CAST(entry.value AS DOUBLE) AS rate, response_id
    FROM rate_bodies, json_each(body, '$.rates') entry
    WHERE (body ->> '$.base') = 'USD' AND json_type(body, '$.rates') = 'OBJECT'
        AND regexp_full_match(body ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(rate_date) > 0
        AND entry.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(rate) AND rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY rate_date, currency ORDER BY fetched_at DESC, response_id DESC, rate DESC) = 1
)
