SELECT CAST(season AS INTEGER) AS season, file_name, CAST(line_no AS INTEGER) AS line_no,
       regexp_replace(value, '\r$', '') AS value
FROM game_lines WHERE season IN (2019, 2020, 2021)
