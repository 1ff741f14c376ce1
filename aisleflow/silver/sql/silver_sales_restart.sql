SELECT * EXCLUDE (landed_at), if(landed_at < TIMESTAMP '2025-03-01', 'run-1', 'run-2') AS _job_run_id
FROM {{surviving_lines}}
