SELECT CAST(season AS INTEGER) AS season,
       regexp_replace(f[8], '["\s]', '', 'g') AS home_league,
       regexp_replace(f[5], '["\s]', '', 'g') AS vis_league,
       CAST(count(*) AS BIGINT) AS n_games,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_home_wins,
       count(*) FILTER (WHERE label = 1) / count(*) AS home_win_rate
FROM chosen GROUP BY 1, 2, 3
