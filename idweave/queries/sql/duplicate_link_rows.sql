-- Exact repeated link-log rows with their number of copies.
SELECT *, count(*)::BIGINT AS copies FROM person_site_links GROUP BY ALL HAVING count(*) >= 2
