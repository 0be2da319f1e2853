WITH headers AS (
    SELECT file_id, line AS header_line,
        [lower(trim(name, ' "' || chr(9)))
            FOR name IN string_split(regexp_replace(line, '^\x{FEFF}', ''), ',')] AS names,
        ['age', 'sex', 'bmi', 'children', 'smoker', 'region', 'charges'] AS expected
    FROM csv_files LEFT JOIN (SELECT * FROM filled_lines WHERE is_header) USING (file_id)
)
SELECT file_id, header_line,
    CASE WHEN header_line IS NULL THEN 'empty' WHEN names = expected THEN 'ok'
         WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'mismatch' END AS verdict,
    len([name FOR name IN expected IF NOT list_contains(coalesce(names, []), name)])::INTEGER AS missing_count
FROM headers
