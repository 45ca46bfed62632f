, split AS (
    SELECT *, ((('0x' || substr(md5(game_key || ':420'), 1, 8))::BIGINT) % 10000) < 7000 AS is_train
    FROM games WHERE season = 2021
),
train AS (SELECT * FROM split WHERE is_train),
priors AS (
    SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY label
)
, vocab_counts AS (
    SELECT token, sum(cnt) AS term_count, count(*) AS n_games FROM token_rows WHERE season = 2021 GROUP BY token
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY term_count DESC, token ASC) - 1 AS INTEGER) AS idx,
           CAST(term_count AS BIGINT) AS term_count, CAST(n_games AS BIGINT) AS n_games
    FROM vocab_counts
)
, train_tokens AS (
    SELECT t.game_key, t.label, x.token FROM train t, unnest(list_distinct(t.tokens)) AS x(token)
),
totals AS (
    SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM train
),
weights AS (
    SELECT max(share) FILTER (WHERE label = 0) AS w0, max(share) FILTER (WHERE label = 1) AS w1 FROM priors
),
present AS (
    SELECT token, count(*) FILTER (WHERE label = 0) AS p0, count(*) FILTER (WHERE label = 1) AS p1
    FROM train_tokens JOIN (SELECT token FROM vocab WHERE idx < 262144) USING (token)
    GROUP BY token
),
w AS (
    SELECT token, p0 + p1 AS n_present, n0 + n1 - p0 - p1 AS n_absent,
           p0 * w0 AS pw0, p1 * w1 AS pw1, (n0 - p0) * w0 AS aw0, (n1 - p1) * w1 AS aw1,
           n0 * w0 AS tw0, n1 * w1 AS tw1
    FROM present, totals, weights
)
SELECT token, CAST(n_present AS BIGINT) AS n_present, CAST(n_absent AS BIGINT) AS n_absent,
       (1 - (tw0 / (tw0 + tw1)) ** 2 - (tw1 / (tw0 + tw1)) ** 2)
       - ((aw0 + aw1) / (tw0 + tw1)) * CASE WHEN aw0 + aw1 > 0 THEN 1 - (aw0 / (aw0 + aw1)) ** 2 - (aw1 / (aw0 + aw1)) ** 2 ELSE 0 END
       - ((pw0 + pw1) / (tw0 + tw1)) * CASE WHEN pw0 + pw1 > 0 THEN 1 - (pw0 / (pw0 + pw1)) ** 2 - (pw1 / (pw0 + pw1)) ** 2 ELSE 0 END
       AS gain
FROM w WHERE n_present >= 10 AND n_absent >= 10
