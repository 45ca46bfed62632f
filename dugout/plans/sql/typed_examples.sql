SELECT CAST(label AS INTEGER) AS label, tokens AS features FROM games
