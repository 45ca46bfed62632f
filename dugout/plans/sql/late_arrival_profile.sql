, dated AS (
    SELECT season, loaded_at, try_strptime(regexp_replace(f[1], '["\s]', '', 'g'), '%Y%m%d') AS d
    FROM distinct_lines
    WHERE regexp_matches(regexp_replace(f[1], '["\s]', '', 'g'), '^[0-9]{8}$')
),
delays AS (
    SELECT season,
           CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(d AS DATE)::TIMESTAMP)) / 86400000000.0) AS BIGINT) AS delay_days
    FROM dated WHERE d IS NOT NULL
)
SELECT CAST(season AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE delay_days > 7) AS BIGINT) AS n_over_7_days,
       CAST(count(*) FILTER (WHERE delay_days > 30) AS BIGINT) AS n_over_30_days,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM delays GROUP BY season
