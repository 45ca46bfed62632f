, season_tokens AS (SELECT DISTINCT season, token FROM token_rows),
first_seen AS (SELECT token, min(season) AS season FROM season_tokens GROUP BY token)
SELECT CAST(s.season AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS n_tokens,
       CAST(count(*) FILTER (WHERE f.season = s.season) AS BIGINT) AS n_new
FROM season_tokens s JOIN first_seen f USING (token)
GROUP BY s.season
