SELECT CAST(season AS INTEGER) AS season, game_key, CAST(label AS INTEGER) AS label, tokens FROM games
