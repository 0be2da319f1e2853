WITH customers AS (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM wh_customers),
regions AS (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM wh_regions),
facts AS (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM wh_claims)
SELECT table_name, name AS column_name, row_count, value AS violations, value = 0 AS passed
FROM (
    SELECT 'wh_customers' AS table_name, * FROM (UNPIVOT customers ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'wh_regions', * FROM (UNPIVOT regions ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'wh_claims', * FROM (UNPIVOT facts ON COLUMNS(* EXCLUDE row_count))
)
