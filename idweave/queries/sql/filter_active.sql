-- Active and live link rows.
SELECT * FROM person_site_links
WHERE (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL) AND OpCode IN ('I', 'U')
