, split AS (
    SELECT *, ((('0x' || substr(md5(game_key || ':420'), 1, 8))::BIGINT) % 10000) < 7000 AS is_train
    FROM games WHERE season = 2021
),
train AS (SELECT * FROM split WHERE is_train),
priors AS (
    SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY label
)
SELECT t.game_key, CAST(t.label AS INTEGER) AS label,
       CASE WHEN (SELECT count(*) FROM priors) < 2 THEN 1.0 ELSE 1.0 - p.share END AS weight
FROM train t JOIN priors p USING (label)
