SELECT 'bronze_' || feed AS bronze_table, file_path AS _source_file, count(*) AS row_count,
    run_by_landing AS _job_run_id
FROM {{landed_records}}
GROUP BY ALL
