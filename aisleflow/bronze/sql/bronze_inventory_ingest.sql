SELECT * EXCLUDE (source_file, landed_at), source_file AS _source_file, 'run-1' AS _job_run_id FROM {{landed_counts}}
