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
    SELECT *, upper(home_team) AS home, upper(vis_team) AS vis
    FROM records
    QUALIFY row_number() OVER (PARTITION BY game_key ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1
)
, sides AS (
    SELECT game_key, 'home' AS side, season, game_date, home AS team FROM current
    UNION ALL
    SELECT game_key, 'vis', season, game_date, vis FROM current
)
, past AS (
    SELECT s.game_key, s.side,
           count(p.game_key) AS games,
           count(CASE WHEN p.won THEN 1 END) AS wins,
           count(CASE WHEN s.game_date - p.game_date <= 30 THEN 1 END) AS recent_games,
           count(CASE WHEN s.game_date - p.game_date <= 30 AND p.won THEN 1 END) AS recent_wins,
           CAST(min(s.game_date - p.game_date) AS INTEGER) AS rest_days
    FROM sides s
    LEFT JOIN (
        SELECT game_key, season, game_date, home AS team,
               CASE WHEN home = vis THEN home_score <> vis_score ELSE home_score > vis_score END AS won FROM current
        UNION ALL
        SELECT game_key, season, game_date, vis, vis_score > home_score FROM current WHERE home <> vis
    ) p ON p.season = s.season AND p.team = s.team AND p.game_date < s.game_date
    GROUP BY ALL
)
SELECT c.game_key, c.season, c.game_date, CAST(CASE WHEN c.home_score > c.vis_score THEN 1 ELSE 0 END AS INTEGER) AS label,
       h.games AS home_games, h.wins AS home_wins, h.recent_games AS home_recent_games, h.recent_wins AS home_recent_wins, h.rest_days AS home_rest_days,
       v.games AS vis_games, v.wins AS vis_wins, v.recent_games AS vis_recent_games, v.recent_wins AS vis_recent_wins, v.rest_days AS vis_rest_days
FROM current c
JOIN past h ON h.game_key = c.game_key AND h.side = 'home'
JOIN past v ON v.game_key = c.game_key AND v.side = 'vis'
