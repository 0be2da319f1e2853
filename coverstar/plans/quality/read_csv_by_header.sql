WITH headers AS (
    SELECT file_id, ['age', 'sex', 'bmi', 'children', 'smoker', 'region', 'charges'] AS expected,
        [lower(trim(name, ' "' || chr(9))) FOR name IN split(regexp_replace(line, '^\x{FEFF}', ''), ',')] AS names,
        names <> expected AND list_sort(names) = list_sort(expected) AS was_reordered,
        [list_position(if(was_reordered, names, expected), name) FOR name IN expected] AS places
    FROM filled_lines
    WHERE is_header
)
SELECT file_id, was_reordered, integers[places[1]] AS age, texts[places[2]] AS sex, doubles[places[3]] AS bmi,
    integers[places[4]] AS children, texts[places[5]] AS smoker, texts[places[6]] AS region,
    doubles[places[7]] AS charges,
    CASE WHEN len(texts) <> 7
        OR list_count([texts[places[n]] FOR n IN [1, 3, 4, 7]]) <> list_count([age, bmi, children, charges])
    THEN line END AS corrupt_line
FROM csv_fields JOIN headers USING (file_id)
