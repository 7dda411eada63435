-- Per link: versions, deletions, time span and whether it is a current link.
WITH d AS (SELECT DISTINCT * FROM person_site_links),
ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
), cur AS (
  SELECT DISTINCT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
  FROM ranked
  WHERE rnk = 1 AND (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL)
    AND OpCode IN ('I', 'U') AND MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
), h AS (
  SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier,
         count(*)::BIGINT AS versions, count(*) FILTER (WHERE OpCode = 'D')::BIGINT AS deletes,
         min(CorrelationModifiedDateTime) AS first_modified, max(CorrelationModifiedDateTime) AS last_modified
  FROM d GROUP BY ALL
)
SELECT h.*, EXISTS (SELECT 1 FROM cur c
                    WHERE c.MVIPersonICN IS NOT DISTINCT FROM h.MVIPersonICN
                      AND c.MVITreatingFacilityInstitutionSID IS NOT DISTINCT FROM h.MVITreatingFacilityInstitutionSID
                      AND c.TreatingFacilityPersonIdentifier IS NOT DISTINCT FROM h.TreatingFacilityPersonIdentifier) AS is_current
FROM h
