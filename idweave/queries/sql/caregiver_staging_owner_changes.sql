-- Staged (EDIPI, caregiver) pairs the current owner lookup no longer supports.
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
, staged AS (
  SELECT EDIPI, ICN, count(*) AS staged_rows FROM caregiver_staging WHERE EDIPI IS NOT NULL GROUP BY ALL
)
SELECT s.EDIPI, s.ICN AS staged_icn,
       (SELECT count(*) FROM owners o WHERE o.EDIPI = s.EDIPI)::BIGINT AS current_owners,
       CASE WHEN (SELECT count(*) FROM owners o WHERE o.EDIPI = s.EDIPI) = 0 THEN 'no owner'
            ELSE 'other owner' END AS kind,
       s.staged_rows::BIGINT AS staged_rows
FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM owners o WHERE o.EDIPI = s.EDIPI AND o.MVIPersonICN = s.ICN)
