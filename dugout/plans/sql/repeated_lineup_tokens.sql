SELECT game_key, token, CAST(cnt AS INTEGER) AS n FROM token_rows WHERE cnt > 1
