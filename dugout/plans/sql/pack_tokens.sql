SELECT DISTINCT file_name, CAST(line_no AS INTEGER) AS line_no, game_key, tokens FROM valid
