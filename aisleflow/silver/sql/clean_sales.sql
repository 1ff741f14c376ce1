SELECT * EXCLUDE (landed_at) FROM {{surviving_lines}}
