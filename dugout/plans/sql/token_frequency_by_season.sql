SELECT CAST(season AS INTEGER) AS season, token, CAST(sum(cnt) AS BIGINT) AS n_occurrences,
       CAST(count(*) AS BIGINT) AS n_games
FROM token_rows GROUP BY 1, 2
