-- Listed files against the rows each table attributes to them.
WITH paths AS (
  SELECT path FROM landing_files
  UNION SELECT source_file FROM person_site_links
  UNION SELECT source_file FROM caregiver_events
  UNION SELECT source_file FROM rating_updates
)
SELECT p.path, l.folder, l.path IS NOT NULL AS listed,
       (SELECT count(*) FROM person_site_links x WHERE x.source_file = p.path)::BIGINT AS link_rows,
       (SELECT count(*) FROM caregiver_events x WHERE x.source_file = p.path)::BIGINT AS event_rows,
       (SELECT count(*) FROM rating_updates x WHERE x.source_file = p.path)::BIGINT AS rating_rows
FROM paths p LEFT JOIN landing_files l ON l.path = p.path
WHERE p.path IS NOT NULL
