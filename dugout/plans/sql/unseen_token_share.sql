, vocab_counts AS (
    SELECT token, sum(cnt) AS term_count, count(*) AS n_games FROM token_rows WHERE season = 2021 GROUP BY token
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY term_count DESC, token ASC) - 1 AS INTEGER) AS idx,
           CAST(term_count AS BIGINT) AS term_count, CAST(n_games AS BIGINT) AS n_games
    FROM vocab_counts
)
, per_game AS (
    SELECT r.season, r.game_key, sum(r.cnt) AS occ,
           sum(CASE WHEN v.token IS NULL THEN r.cnt ELSE 0 END) AS unseen,
           count(v.token) AS known
    FROM token_rows r LEFT JOIN (SELECT token FROM vocab WHERE idx < 262144) v USING (token)
    WHERE r.season IN (2019, 2020)
    GROUP BY ALL
)
SELECT CAST(season AS INTEGER) AS test_season, CAST(sum(occ) AS BIGINT) AS n_occurrences,
       CAST(sum(unseen) AS BIGINT) AS n_unseen, sum(unseen) / sum(occ) AS unseen_share,
       CAST(count(*) FILTER (WHERE known = 0) AS BIGINT) AS n_games_no_known
FROM per_game GROUP BY season
