-- Seed caregivers with each newest owner of their EDIPI.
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
SELECT s.case_number, substr(s.person_icn, 1, 10) AS ICN, o.EDIPI
FROM caregiver_seed s JOIN owners o ON substr(s.person_icn, 1, 10) = o.MVIPersonICN
