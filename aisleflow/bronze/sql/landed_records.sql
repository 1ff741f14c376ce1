-- The non-blank lines of each feed file's earliest version. record is null unless the line is one JSON object.
SELECT regexp_extract(file_path, '/(sales|inventory)_raw[^/]*$', 1) AS feed, file_path, landed_at, line_text,
    CASE WHEN regexp_matches(line_text, '^\s*\{') THEN try_cast(line_text AS JSON) END AS record,
    if(timezone('UTC', landed_at) < TIMESTAMP '2025-03-01', 'run-1', 'run-2') AS run_by_landing
FROM (SELECT * FROM landing_lines QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_path))
WHERE regexp_full_match(file_path, 'feeds/([^_.][^/]*/)*(sales|inventory)_raw[^/]*\.jsonl')
    AND regexp_matches(line_text, '\S')
