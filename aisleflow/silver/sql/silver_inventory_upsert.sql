SELECT *, 'run-1' AS _job_run_id FROM {{latest_inventory}}
