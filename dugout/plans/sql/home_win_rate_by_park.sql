, per_park AS (
    SELECT regexp_replace(f[17], '["\s]', '', 'g') AS park_id, count(*) AS n_games,
           count(*) FILTER (WHERE label = 1) AS n_home_wins
    FROM chosen GROUP BY 1
)
SELECT p.park_id, k.name AS park_name, CAST(n_games AS BIGINT) AS n_games,
       CAST(n_home_wins AS BIGINT) AS n_home_wins, n_home_wins / n_games AS home_win_rate
FROM per_park p LEFT JOIN parks k ON k.park_id = p.park_id
