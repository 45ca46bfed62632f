, quoted AS (
    SELECT season, file_name, line_no, loaded_at,
           list_transform(
               regexp_extract_all(regexp_replace(value, '\r$', ''),
                                  '(?:^|,)("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,]*)', 1),
               lambda x: CASE WHEN starts_with(x, '"')
                              THEN replace(CASE WHEN regexp_matches(substr(x, 2), '(^|[^"])("")*"$')
                                                THEN substr(x, 2, length(x) - 2) ELSE substr(x, 2) END, '""', '"')
                              ELSE x END) AS raw
    FROM game_lines
),
parsed AS (
    SELECT season, file_name, line_no, loaded_at,
           list_transform(raw, lambda x: nullif(regexp_replace(x, '^\s+|\s+$', '', 'g'), '')) AS v
    FROM quoted
),
records AS (
    SELECT DISTINCT ON (file_name, line_no)
           file_name, CAST(line_no AS INTEGER) AS line_no, CAST(season AS INTEGER) AS season, loaded_at,
           v[7] || v[1] || v[2] AS game_key,
           CAST(strptime(v[1], '%Y%m%d') AS DATE) AS game_date,
           CAST(v[2] AS INTEGER) AS game_number, v[4] AS vis_team, v[7] AS home_team,
           CAST(v[10] AS INTEGER) AS vis_score, CAST(v[11] AS INTEGER) AS home_score,
           v[13] AS day_night, v[17] AS park_id,
           [v[78], v[80], v[82], v[84]] AS umpire_ids,
           [v[106], v[109], v[112], v[115], v[118], v[121], v[124], v[127], v[130]] AS vis_lineup,
           [v[133], v[136], v[139], v[142], v[145], v[148], v[151], v[154], v[157]] AS home_lineup
    FROM parsed
    WHERE len(v) >= 157
      AND regexp_matches(coalesce(v[1], ''), '^[0-9]{8}$') AND try_strptime(v[1], '%Y%m%d') IS NOT NULL
      AND regexp_matches(coalesce(v[2], ''), '^[0-9]$')
      AND v[4] IS NOT NULL AND v[7] IS NOT NULL AND v[17] IS NOT NULL
      AND regexp_matches(coalesce(v[10], ''), '^[0-9]+$')
      AND regexp_matches(coalesce(v[11], ''), '^[0-9]+$')
)
, current AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY game_key ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1
)
, lineups AS (
    SELECT game_key || 'V' AS lineup, vis_lineup AS ids, vis_score > home_score AS won FROM current
    UNION ALL
    SELECT game_key || 'H', home_lineup, home_score > vis_score FROM current
)
, starts AS (SELECT DISTINCT lineup, won, id FROM (SELECT lineup, won, unnest(ids) AS id FROM lineups) WHERE id IS NOT NULL)
, pairs AS (
    SELECT a.id AS player_a, b.id AS player_b, count(*) AS n_together, count_if(a.won) AS wins_together
    FROM starts a JOIN starts b ON a.lineup = b.lineup AND a.id < b.id
    GROUP BY ALL
)
, apart AS (
    SELECT player_a, player_b, count(*) AS n, count_if(won) AS wins
    FROM (
        SELECT p.player_a, p.player_b, s.lineup, any_value(s.won) AS won
        FROM pairs p JOIN starts s ON s.id IN (p.player_a, p.player_b)
        GROUP BY ALL HAVING count(*) = 1
    )
    GROUP BY ALL
)
SELECT player_a, player_b, CAST(n_together AS BIGINT) AS n_together, CAST(wins_together AS BIGINT) AS wins_together,
       coalesce(n, 0) AS n_apart, CAST(coalesce(wins, 0) AS BIGINT) AS wins_apart,
       wins_together / n_together AS win_rate_together, wins / n AS win_rate_apart
FROM pairs LEFT JOIN apart USING (player_a, player_b)
