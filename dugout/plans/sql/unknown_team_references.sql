, named AS (
    SELECT file_name, line_no, f FROM distinct_lines
    WHERE len(f) >= 7 AND regexp_matches(regexp_replace(f[1], '["\s]', '', 'g'), '^[0-9]{8}$')
),
refs AS (
    SELECT file_name, line_no, 'V' AS side, regexp_replace(f[4], '["\s]', '', 'g') AS team_code FROM named
    UNION ALL
    SELECT file_name, line_no, 'H' AS side, regexp_replace(f[7], '["\s]', '', 'g') AS team_code FROM named
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, side, team_code FROM refs
WHERE team_code NOT IN (SELECT team_id FROM teams)
