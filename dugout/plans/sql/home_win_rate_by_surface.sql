, per_park AS (
    SELECT regexp_replace(f[17], '["\s]', '', 'g') AS park_id, count(*) AS n_games,
           count(*) FILTER (WHERE label = 1) AS n_home_wins
    FROM chosen GROUP BY 1
)
SELECT lower(regexp_replace(k.surface, '^\s+|\s+$', '', 'g')) AS surface, CAST(sum(n_games) AS BIGINT) AS n_games,
       CAST(sum(n_home_wins) AS BIGINT) AS n_home_wins, sum(n_home_wins) / sum(n_games) AS home_win_rate
FROM per_park p LEFT JOIN parks k ON k.park_id = p.park_id
GROUP BY 1
