SELECT CAST(season AS INTEGER) AS season, file_name, CAST(line_no AS INTEGER) AS line_no,
       CASE chk WHEN 1 THEN 'short' WHEN 2 THEN 'empty_field' WHEN 3 THEN 'bad_score' END AS reason
FROM distinct_lines WHERE chk <> 0
