SELECT * EXCLUDE (landed_at) FROM {{newest_counts}}
