-- Row count of the link log.
SELECT count(*)::BIGINT AS rows FROM person_site_links
