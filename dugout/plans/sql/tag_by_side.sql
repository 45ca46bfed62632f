, long_lines AS (
    SELECT file_name, line_no, f FROM distinct_lines WHERE len(f) >= 157
),
slots AS (
    SELECT * FROM (VALUES
        (1, 3, ''), (2, 4, 'V'), (3, 5, 'V'), (4, 7, 'H'), (5, 8, 'H'), (6, 13, ''), (7, 17, ''),
        (8, 78, ''), (9, 80, ''), (10, 82, ''), (11, 84, ''), (12, 90, 'V'), (13, 92, 'H'),
        (14, 102, 'V'), (15, 104, 'H'),
        (16, 106, 'V'), (17, 109, 'V'), (18, 112, 'V'), (19, 115, 'V'), (20, 118, 'V'),
        (21, 121, 'V'), (22, 124, 'V'), (23, 127, 'V'), (24, 130, 'V'),
        (25, 133, 'H'), (26, 136, 'H'), (27, 139, 'H'), (28, 142, 'H'), (29, 145, 'H'),
        (30, 148, 'H'), (31, 151, 'H'), (32, 154, 'H'), (33, 157, 'H')) AS s(slot, pos, suffix)
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(slot AS INTEGER) AS slot, f[pos] || suffix AS token
FROM long_lines, slots
