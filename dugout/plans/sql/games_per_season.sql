SELECT CAST(season AS INTEGER) AS season, regexp_replace(f[8], '["\s]', '', 'g') AS home_league,
       CAST(count(*) AS BIGINT) AS n_games
FROM chosen GROUP BY 1, 2
