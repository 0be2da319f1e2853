WITH objects AS (
    SELECT *, regexp_replace(object_key, '[^/]*$', '') AS folder
    FROM landed_files
    WHERE ends_with(object_key, '.parquet')
),
loads AS (SELECT unnest([1, 2, 3]) AS load_no),
loaded AS (
    SELECT * FROM loads, valid_rows LEFT JOIN objects USING (file_id)
    WHERE sex IS NOT NULL AND children IS NOT NULL
        AND (load_no = 2 OR folder = (SELECT folder FROM objects ORDER BY last_modified DESC, file_id DESC LIMIT 1))
),
described AS (
    SELECT load_no, count(src_id) AS facts, count(DISTINCT region) AS regions, least(facts, 1) AS one,
        count(DISTINCT (age, sex, bmi, smoker, children)) FILTER (src_id IS NOT NULL) AS people,
        [('dim_customers', 'customer_id', 1, 'bigint', people, people),
         ('dim_customers', 'age', 2, 'int', people, count(DISTINCT age)),
         ('dim_customers', 'age_group', 3, 'string', people, count(DISTINCT age_group)),
         ('dim_customers', 'sex', 4, 'string', people, count(DISTINCT sex)),
         ('dim_customers', 'bmi', 5, 'double', people, count(DISTINCT bmi)),
         ('dim_customers', 'bmi_category', 6, 'string', people, count(DISTINCT bmi_category)),
         ('dim_customers', 'smoker', 7, 'string', people, count(DISTINCT smoker)),
         ('dim_customers', 'children', 8, 'int', people, count(DISTINCT children)),
         ('dim_customers', 'ingestion_ts', 9, 'timestamp_ntz', people, one),
         ('dim_regions', 'region_id', 1, 'bigint', regions, regions),
         ('dim_regions', 'region_name', 2, 'string', regions, regions),
         ('fact_claims', 'claim_id', 1, 'bigint', facts, facts),
         ('fact_claims', 'customer_id', 2, 'bigint', facts, people),
         ('fact_claims', 'region_id', 3, 'bigint', facts, regions),
         ('fact_claims', 'charges', 4, 'double', facts, count(DISTINCT charges)),
         ('fact_claims', 'charges_bucket', 5, 'string', facts, count(DISTINCT charges_bucket)),
         ('fact_claims', 'risk_score', 6, 'double', facts, count(DISTINCT risk_score)),
         ('fact_claims', 'job_version', 7, 'string', facts, one),
         ('fact_claims', 'loaded_at', 8, 'timestamp_ntz', facts, one)] AS entries
    FROM loads LEFT JOIN loaded USING (load_no)
    GROUP BY load_no
)
SELECT load_no, c[1] AS table_name, c[2] AS column_name, c[3] AS column_no, c[4] AS data_type,
    c[5] AS row_count, c[6] AS distinct_count
FROM (SELECT load_no, unnest(entries) AS c FROM described)
