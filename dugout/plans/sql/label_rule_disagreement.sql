, long_lines AS (
    SELECT season, f[10] AS v, f[11] AS h FROM distinct_lines WHERE len(f) >= 157
),
labelled AS (
    SELECT season, CAST(h > v AS INTEGER) AS label_text,
           CAST(CAST(regexp_replace(h, '^\s+|\s+$', '', 'g') AS BIGINT)
                > CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS BIGINT) AS INTEGER) AS label_numeric
    FROM long_lines
    WHERE regexp_matches(regexp_replace(v, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
      AND regexp_matches(regexp_replace(h, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
)
SELECT CAST(season AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE label_numeric = 1) AS BIGINT) AS n_home_wins_numeric,
       CAST(count(*) FILTER (WHERE label_text = 1) AS BIGINT) AS n_home_wins_text,
       CAST(count(*) FILTER (WHERE label_text <> label_numeric) AS BIGINT) AS n_disagree
FROM labelled GROUP BY season
