-- Landing files in arrival order with their position.
SELECT path, modificationTime, row_number() OVER (ORDER BY modificationTime, path)::BIGINT AS position
FROM landing_files
