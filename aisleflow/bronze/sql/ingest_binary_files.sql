SELECT file_path AS _source_file, octet_length(content) AS length, sha256(content) AS content_sha256
FROM landing_files
WHERE regexp_full_match(file_path, 'scans/([^_.][^/]*/)*[^_./][^/]*\.bin') AND octet_length(content) > 0
