SELECT substr(object_key, 11) AS relative_path, size_bytes, last_modified, count(*) OVER () AS file_count
FROM bucket_objects
WHERE bucket = 'retail-landing-zone-7f3a' AND starts_with(object_key, 'raw/sales/') AND NOT ends_with(object_key, '/')
