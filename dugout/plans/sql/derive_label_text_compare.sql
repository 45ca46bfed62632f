SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(f[11] > f[10] AS INTEGER) AS label_text,
       CASE WHEN regexp_matches(regexp_replace(f[10], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
             AND regexp_matches(regexp_replace(f[11], '^\s+|\s+$', '', 'g'), '^[0-9]+$')
            THEN CAST(CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS BIGINT)
                      > CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS BIGINT) AS INTEGER) END AS label_numeric
FROM distinct_lines WHERE len(f) >= 157
