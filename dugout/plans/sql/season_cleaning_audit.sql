, rows_per_season AS (
    SELECT season, count(*) AS n_rows FROM game_lines GROUP BY season
),
per_line AS (
    SELECT season,
           count(*) AS n_lines,
           count(*) FILTER (WHERE chk = 1) AS n_short,
           count(*) FILTER (WHERE chk = 2) AS n_empty_field,
           count(*) FILTER (WHERE chk = 3) AS n_bad_score,
           count(*) FILTER (WHERE chk = 0) AS n_valid
    FROM distinct_lines GROUP BY season
),
per_game AS (
    SELECT season, count(DISTINCT game_key) AS n_games FROM valid GROUP BY season
)
SELECT CAST(r.season AS INTEGER) AS season, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_lines AS BIGINT) AS n_lines,
       CAST(n_short AS BIGINT) AS n_short, CAST(n_empty_field AS BIGINT) AS n_empty_field,
       CAST(n_bad_score AS BIGINT) AS n_bad_score, CAST(n_valid AS BIGINT) AS n_valid,
       CAST(coalesce(n_games, 0) AS BIGINT) AS n_games
FROM rows_per_season r JOIN per_line l USING (season) LEFT JOIN per_game g USING (season)
