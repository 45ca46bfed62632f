-- Shared common table expressions: delivered lines split at every comma,
-- their cleaning check, the valid lines, and each game's current version.
WITH lines AS (
    SELECT season, file_name, line_no, loaded_at, value,
           string_split(regexp_replace(value, '\r$', ''), ',') AS f
    FROM game_lines
),
checked AS (
    SELECT *,
        CASE
            WHEN len(f) < 157 THEN 1
            WHEN len(list_filter(
                    [3, 4, 5, 7, 8, 10, 11, 13, 17, 78, 80, 82, 84, 90, 92, 102, 104,
                     106, 109, 112, 115, 118, 121, 124, 127, 130,
                     133, 136, 139, 142, 145, 148, 151, 154, 157],
                    lambda p: regexp_replace(
                        CASE WHEN regexp_matches(regexp_replace(f[p], '^\s+|\s+$', '', 'g'), '^".*"$')
                             THEN substr(regexp_replace(f[p], '^\s+|\s+$', '', 'g'), 2,
                                         length(regexp_replace(f[p], '^\s+|\s+$', '', 'g')) - 2)
                             ELSE f[p] END,
                        '^\s+|\s+$', '', 'g') = '')) > 0 THEN 2
            WHEN NOT (regexp_matches(regexp_replace(f[10], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
                  AND regexp_matches(regexp_replace(f[11], '^\s+|\s+$', '', 'g'), '^[0-9]+$')) THEN 3
            ELSE 0
        END AS chk
    FROM lines
),
valid AS (
    SELECT season, file_name, line_no, loaded_at, f,
           CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS INTEGER) AS vis_score,
           CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS INTEGER) AS home_score,
           regexp_replace(f[7], '["\s]', '', 'g') || regexp_replace(f[1], '["\s]', '', 'g')
               || regexp_replace(f[2], '["\s]', '', 'g') AS game_key,
           [f[3], f[4] || 'V', f[5] || 'V', f[7] || 'H', f[8] || 'H', f[13], f[17],
            f[78], f[80], f[82], f[84], f[90] || 'V', f[92] || 'H', f[102] || 'V', f[104] || 'H',
            f[106] || 'V', f[109] || 'V', f[112] || 'V', f[115] || 'V', f[118] || 'V',
            f[121] || 'V', f[124] || 'V', f[127] || 'V', f[130] || 'V',
            f[133] || 'H', f[136] || 'H', f[139] || 'H', f[142] || 'H', f[145] || 'H',
            f[148] || 'H', f[151] || 'H', f[154] || 'H', f[157] || 'H'] AS tokens
    FROM checked
    WHERE chk = 0
),
chosen AS (
    SELECT *, CAST(home_score > vis_score AS INTEGER) AS label
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_key
                                     ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
        FROM valid
    )
    WHERE rn = 1
),
games AS (
    SELECT season, game_key, label, tokens FROM chosen
),
distinct_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) AS dn
        FROM checked
    ) WHERE dn = 1
),
token_rows AS (
    SELECT g.season, g.game_key, g.label, t.token, count(*) AS cnt
    FROM games g, unnest(g.tokens) AS t(token)
    GROUP BY ALL
)
