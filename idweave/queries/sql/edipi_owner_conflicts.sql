-- EDIPIs whose newest active owner is not a single person.
WITH
pairs AS (
  SELECT EDIPI, MVIPersonICN, max(calc_IngestionTimestamp) AS IngestionTimeStamp
  FROM person_site_links
  WHERE MVITreatingFacilityInstitutionSID = 5667
    AND (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL)
  GROUP BY EDIPI, MVIPersonICN
), owners AS (
  SELECT EDIPI, MVIPersonICN, IngestionTimeStamp FROM (
    SELECT *, RANK() OVER (PARTITION BY EDIPI ORDER BY IngestionTimeStamp DESC) AS rnk FROM pairs)
  WHERE rnk = 1
)
SELECT EDIPI, count(*)::BIGINT AS owner_count, max(IngestionTimeStamp) AS newest_ingestion
FROM owners WHERE EDIPI IS NOT NULL GROUP BY EDIPI HAVING count(*) >= 2
