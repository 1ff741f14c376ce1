SELECT unnest(string_split(regexp_replace(decode(content), '\x1e\z', ''), chr(30))) AS "value",
    file_path AS _source_file
FROM landing_files
WHERE regexp_full_match(file_path, 'journals/([^_.][^/]*/)*[^_./][^/]*\.log') AND octet_length(content) > 0
