, split AS (
    SELECT game_key, label, list_distinct(tokens) AS own,
           ((('0x' || substr(md5(game_key || ':420'), 1, 8))::BIGINT) % 10000) < 7000 AS is_train
    FROM games WHERE season = 2021
),
pairs AS (
    SELECT a.game_key, b.game_key AS near, b.label AS near_label,
           len(list_intersect(a.own, b.own)) / (len(a.own) + len(b.own) - len(list_intersect(a.own, b.own))) AS likeness
    FROM split a, split b WHERE NOT a.is_train AND b.is_train
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY game_key ORDER BY likeness DESC, near) AS place FROM pairs
),
lists AS (
    SELECT game_key, list(near ORDER BY place) AS neighbours, avg(near_label) AS home_win_share
    FROM best WHERE place <= 25 GROUP BY game_key
)
SELECT s.game_key, CAST(s.label AS INTEGER) AS label, coalesce(l.neighbours, []) AS neighbours, l.home_win_share,
       CASE WHEN l.home_win_share > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM split s LEFT JOIN lists l USING (game_key) WHERE NOT s.is_train
