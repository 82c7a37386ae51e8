-- Each file's size and MD5, and the first file fetched with the same body.
SELECT file_id, strlen(body) AS n_bytes, md5(body) AS checksum,
       first_value(file_id) OVER (PARTITION BY body ORDER BY fetched_at, file_id) AS first_file_id,
       first_file_id = file_id AS is_new
FROM source_files
WHERE body IS NOT NULL
