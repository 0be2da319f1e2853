WITH landed AS (SELECT file_id, count(line) AS lines FROM csv_files LEFT JOIN raw_lines USING (file_id) GROUP BY ALL),
parsed AS (SELECT *, sex IS NOT NULL AND children IS NOT NULL AS is_whole
    FROM checked_extract_rows WHERE origin = 'csv')
SELECT file_id, lines AS lines_landed, lines - count(line_id) AS lines_skipped,
    count(*) FILTER (NOT is_valid) AS rows_dropped,
    count(*) FILTER (is_valid AND NOT is_whole) AS rows_set_aside,
    count(*) FILTER (is_valid AND is_whole) AS rows_loadable,
    coalesce(sum(charges) FILTER (is_valid), 0) AS charges_valid,
    coalesce(sum(charges) FILTER (is_valid AND is_whole), 0) AS charges_loadable
FROM landed LEFT JOIN parsed USING (file_id)
GROUP BY file_id, lines
