-- The whole link log.
SELECT * FROM person_site_links
