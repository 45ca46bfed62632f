, vocab_counts AS (
    SELECT token, sum(cnt) AS term_count, count(*) AS n_games FROM token_rows WHERE season = 2021 GROUP BY token
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY term_count DESC, token ASC) - 1 AS INTEGER) AS idx,
           CAST(term_count AS BIGINT) AS term_count, CAST(n_games AS BIGINT) AS n_games
    FROM vocab_counts
)
SELECT r.game_key, v.idx, CAST(r.cnt AS INTEGER) AS n FROM token_rows r JOIN vocab v USING (token)
WHERE r.season = 2021 AND v.idx < 262144
