, standing AS (
    SELECT game_key, source, home_win_prob AS chance
    FROM (SELECT DISTINCT * FROM forecasts)
    WHERE home_win_prob BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY game_key, source ORDER BY issued_at DESC, forecast_id DESC) = 1
)
, blended AS (SELECT *, avg(chance) OVER (PARTITION BY game_key) AS consensus, count(*) OVER (PARTITION BY game_key) AS sources FROM standing)
SELECT g.season, b.source, count(*) AS n_games, avg((chance - label) ** 2) AS source_brier, avg((consensus - label) ** 2) AS consensus_brier
FROM games g JOIN blended b USING (game_key)
WHERE sources >= 2
GROUP BY ALL
