-- Distinct person ids of the link log.
SELECT DISTINCT MVIPersonICN FROM person_site_links
