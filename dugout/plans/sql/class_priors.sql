, split AS (
    SELECT *, ((('0x' || substr(md5(game_key || ':420'), 1, 8))::BIGINT) % 10000) < 7000 AS is_train
    FROM games WHERE season = 2021
),
train AS (SELECT * FROM split WHERE is_train),
priors AS (
    SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY label
)
SELECT CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS n, share FROM priors
