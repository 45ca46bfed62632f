SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS INTEGER) AS vis_score,
       CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS INTEGER) AS home_score,
       CAST(CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS INTEGER)
            > CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS INTEGER) AS INTEGER) AS label
FROM distinct_lines WHERE chk = 0
