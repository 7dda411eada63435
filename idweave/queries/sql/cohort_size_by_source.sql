-- Cohort links and persons per source.
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
), cohort AS (
  SELECT * FROM ranked
  WHERE rnk = 1 AND (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL)
    AND OpCode IN ('I', 'U') AND POWFlag = 'Y'
)
SELECT MVITreatingFacilityInstitutionSID, count(*)::BIGINT AS links,
       count(DISTINCT MVIPersonICN)::BIGINT AS persons
FROM cohort GROUP BY 1
