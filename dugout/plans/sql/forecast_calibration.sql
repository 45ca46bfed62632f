, fc AS (SELECT DISTINCT * FROM forecasts),
picked AS (
    SELECT *, CASE upper(regexp_replace(pick, '^\s+|\s+$', '', 'g')) WHEN 'H' THEN 1 WHEN 'V' THEN 0 END AS prediction
    FROM fc
),
standing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY game_key, source ORDER BY issued_at DESC, forecast_id DESC) AS rn
        FROM picked WHERE prediction IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.source, least(floor(s.home_win_prob * 10), 9) / 10.0 AS prob_bucket, CAST(count(*) AS BIGINT) AS n_forecasts,
       avg(s.home_win_prob) AS mean_stated, avg(CAST(g.label AS DOUBLE)) AS observed_rate
FROM standing s JOIN games g USING (game_key)
WHERE s.home_win_prob IS NOT NULL
GROUP BY 1, 2
