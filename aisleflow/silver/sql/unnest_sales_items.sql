SELECT * EXCLUDE (qty, source_file, landed_at) FROM {{sales_lines}}
