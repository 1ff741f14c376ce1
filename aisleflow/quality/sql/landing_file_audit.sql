WITH landed AS (
    SELECT file_path, landed_at, sum(strlen(line_text) + 1)::BIGINT AS bytes
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'feeds(/[^_.][^/]*)+')
    GROUP BY 1, 2
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_path)
),
kept AS (
    SELECT file_path, landed_at, count(*) AS stored_rows, count(*) - count(record) AS malformed_rows
    FROM {{landed_records}}
    GROUP BY 1, 2
)
SELECT file_path AS _source_file,
    CASE
        WHEN kept.landed_at = landed.landed_at THEN 'ingested'
        WHEN kept.landed_at < landed.landed_at THEN 'overwritten'
        WHEN regexp_matches(file_path, '/(sales|inventory)_raw[^/]*\.jsonl$') THEN 'no_rows'
        ELSE 'unmatched'
    END AS outcome,
    timezone('UTC', landed.landed_at) AS modified_at, bytes, coalesce(stored_rows, 0) AS stored_rows,
    coalesce(malformed_rows, 0) AS malformed_rows
FROM landed LEFT JOIN kept USING (file_path)
