, quoted AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(regexp_replace(value, '\r$', ''),
                                  '(?:^|,)("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,]*)', 1),
               lambda x: CASE WHEN starts_with(x, '"')
                              THEN replace(CASE WHEN regexp_matches(substr(x, 2), '(^|[^"])("")*"$')
                                                THEN substr(x, 2, length(x) - 2) ELSE substr(x, 2) END, '""', '"')
                              ELSE x END) AS fields
    FROM game_lines
)
SELECT DISTINCT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields
FROM quoted
