SELECT game_key, CAST(season AS INTEGER) AS season, CAST(label AS INTEGER) AS label
FROM games WHERE season = 2021 AND label = 1
