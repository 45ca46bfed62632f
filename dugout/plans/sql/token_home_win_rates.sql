SELECT token, CAST(count(*) AS BIGINT) AS n_games, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_home_wins,
       count(*) FILTER (WHERE label = 1) / count(*) AS win_rate
FROM token_rows GROUP BY token
