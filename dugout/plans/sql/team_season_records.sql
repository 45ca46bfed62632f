, sides AS (
    SELECT season, regexp_replace(f[4], '["\s]', '', 'g') AS team, false AS home, vis_score AS own, home_score AS other FROM chosen
    UNION ALL
    SELECT season, regexp_replace(f[7], '["\s]', '', 'g') AS team, true AS home, home_score AS own, vis_score AS other FROM chosen
)
SELECT CAST(season AS INTEGER) AS season, team, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE own > other) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE own < other) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE own = other) AS BIGINT) AS ties,
       CAST(count(*) FILTER (WHERE home) AS BIGINT) AS home_games,
       CAST(count(*) FILTER (WHERE home AND own > other) AS BIGINT) AS home_wins
FROM sides GROUP BY 1, 2
