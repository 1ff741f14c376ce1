SELECT * EXCLUDE (landed_at) FROM {{valid_lines}}
