SELECT row_number() OVER (ORDER BY min(src_id)) AS region_id, region AS region_name
FROM valid_rows
GROUP BY region
