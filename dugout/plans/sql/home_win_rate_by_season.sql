SELECT CAST(season AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS n_games,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_home_wins,
       CAST(count(*) FILTER (WHERE vis_score = home_score) AS BIGINT) AS n_ties,
       count(*) FILTER (WHERE label = 1) / count(*) AS home_win_rate
FROM chosen GROUP BY season
