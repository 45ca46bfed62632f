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
           v[20] AS vis_line, v[21] AS home_line, v[13] AS day_night, v[17] AS park_id,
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
, innings AS (
    SELECT *,
           CASE WHEN regexp_full_match(vis_line, '([0-9xX]|\([0-9]+\))+')
                THEN list_sum([coalesce(TRY_CAST(trim(x, '()') AS INTEGER), 0) FOR x IN regexp_extract_all(vis_line, '\([0-9]+\)|.')]) END AS vis_inning_runs,
           CASE WHEN regexp_full_match(home_line, '([0-9xX]|\([0-9]+\))+')
                THEN list_sum([coalesce(TRY_CAST(trim(x, '()') AS INTEGER), 0) FOR x IN regexp_extract_all(home_line, '\([0-9]+\)|.')]) END AS home_inning_runs
    FROM records
)
SELECT file_name, line_no, game_key, vis_score, home_score,
       CAST(vis_inning_runs AS INTEGER) AS vis_inning_runs, CAST(home_inning_runs AS INTEGER) AS home_inning_runs,
       CAST(home_score > vis_score AS INTEGER) AS label, CAST(home_inning_runs > vis_inning_runs AS INTEGER) AS innings_label
FROM innings
WHERE vis_inning_runs IS DISTINCT FROM vis_score OR home_inning_runs IS DISTINCT FROM home_score
