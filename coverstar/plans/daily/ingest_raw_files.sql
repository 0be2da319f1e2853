SELECT file_id, strftime(last_modified, '%Y%m%d_%H%M%S') AS stamp, count(line) AS line_count,
    coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_count
FROM csv_files LEFT JOIN raw_lines USING (file_id)
GROUP BY ALL
