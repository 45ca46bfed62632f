SELECT file_name, CAST(line_no AS INTEGER) AS line_no FROM distinct_lines WHERE chk IN (0, 3)
