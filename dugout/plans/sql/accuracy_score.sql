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
),
pairs AS (
    SELECT s.game_key, s.source, CAST(c.season AS INTEGER) AS season,
           regexp_replace(c.f[13], '["\s]', '', 'g') AS day_night,
           CAST(c.label AS DOUBLE) AS label, CAST(s.prediction AS DOUBLE) AS prediction
    FROM standing s JOIN chosen c USING (game_key)
),
cells AS (
    SELECT source, season, day_night,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM pairs GROUP BY ALL
),
by_source AS (
    SELECT source, sum(tn) AS tn, sum(fp) AS fp, sum(fn) AS fn, sum(tp) AS tp FROM cells GROUP BY source
)
SELECT source, CAST(tn + fp + fn + tp AS BIGINT) AS n_pairs, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy
FROM by_source
