, sides AS (
    SELECT season, regexp_replace(f[7], '["\s]', '', 'g') AS team, true AS home, home_score > vis_score AS won FROM chosen
    UNION ALL
    SELECT season, regexp_replace(f[4], '["\s]', '', 'g') AS team, false AS home, vis_score > home_score AS won FROM chosen
),
per AS (
    SELECT season, team,
           count(*) FILTER (WHERE home) AS home_games, count(*) FILTER (WHERE home AND won) AS home_wins,
           count(*) FILTER (WHERE NOT home) AS road_games, count(*) FILTER (WHERE NOT home AND won) AS road_wins
    FROM sides GROUP BY 1, 2
)
SELECT CAST(season AS INTEGER) AS season, team, CAST(home_games AS BIGINT) AS home_games,
       CAST(road_games AS BIGINT) AS road_games,
       home_wins / nullif(home_games, 0) AS home_win_rate,
       road_wins / nullif(road_games, 0) AS road_win_rate,
       home_wins / nullif(home_games, 0) - road_wins / nullif(road_games, 0) AS home_advantage
FROM per
