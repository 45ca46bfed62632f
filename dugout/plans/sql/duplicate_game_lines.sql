, named AS (
    SELECT regexp_replace(f[7], '["\s]', '', 'g') || regexp_replace(f[1], '["\s]', '', 'g')
               || regexp_replace(f[2], '["\s]', '', 'g') AS game_key, value, file_name, loaded_at
    FROM lines
    WHERE len(f) >= 7 AND regexp_matches(regexp_replace(f[1], '["\s]', '', 'g'), '^[0-9]{8}$')
)
SELECT game_key, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct_values,
       CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM named GROUP BY game_key HAVING count(*) > 1
