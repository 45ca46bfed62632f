, vocab_counts AS (
    SELECT token, sum(cnt) AS term_count, count(*) AS n_games FROM token_rows WHERE season = 2021 GROUP BY token
    HAVING count(*) >= 10
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY term_count DESC, token ASC) - 1 AS INTEGER) AS idx,
           CAST(term_count AS BIGINT) AS term_count, CAST(n_games AS BIGINT) AS n_games
    FROM vocab_counts
)
SELECT token, idx, term_count, n_games FROM vocab WHERE idx < 262144
