-- Per link file: rows, file time, load times and rows about changes over 30 days older.
SELECT p.source_file, count(*)::BIGINT AS rows, max(make_timestamp(l.modificationTime * 1000)) AS file_time,
       min(p.calc_IngestionTimestamp) AS first_ingested, max(p.calc_IngestionTimestamp) AS last_ingested,
       count(*) FILTER (WHERE epoch_ms(p.CorrelationModifiedDateTime) < l.modificationTime - CAST(2592000000 AS BIGINT))::BIGINT AS late_rows
FROM person_site_links p LEFT JOIN landing_files l ON l.path = p.source_file
GROUP BY p.source_file
