WITH archives AS (
    SELECT site, folder, file_name, octet_length(content) AS size_bytes, md5(content) AS md5,
           trim(regexp_replace(lower(file_name[:-5]), '[^a-z0-9]+', '_', 'g'), '_') AS table_name
    FROM export_files
    WHERE ends_with(file_name, '.zip') AND NOT contains(file_name, '/')
)
SELECT *, table_name != '' AND count(*) OVER (PARTITION BY site, folder, table_name) = 1 AS name_ok
FROM archives
