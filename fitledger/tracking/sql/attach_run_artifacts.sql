SELECT parts[1] AS experiment, parts[2] AS run_name, array_to_string(parts[3:], '/') AS artifact_path,
    strlen(body) AS n_bytes, md5(body) AS checksum
FROM (SELECT *, string_split(file_path, '/') AS parts FROM report_files)
WHERE body IS NOT NULL AND len(parts) >= 3 AND NOT list_has_any(parts, ['', '.', '..'])
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, report_id DESC) = 1
