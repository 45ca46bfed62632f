SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(len(f) AS INTEGER) AS n_fields, f AS fields
FROM distinct_lines
