, fc AS (SELECT DISTINCT * FROM forecasts),
picked AS (
    SELECT *, CASE upper(regexp_replace(pick, '^\s+|\s+$', '', 'g')) WHEN 'H' THEN 1 WHEN 'V' THEN 0 END AS prediction
    FROM fc
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_key, source ORDER BY issued_at DESC, forecast_id DESC) AS rn
    FROM picked WHERE prediction IS NOT NULL
),
counted AS (SELECT game_key, source, count(DISTINCT forecast_id) AS n FROM fc GROUP BY ALL)
SELECT r.game_key, r.source, r.forecast_id, r.issued_at, r.home_win_prob,
       CAST(r.prediction AS INTEGER) AS prediction, CAST(c.n AS BIGINT) AS n_forecasts
FROM ranked r JOIN counted c USING (game_key, source)
WHERE rn = 1
