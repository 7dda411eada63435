-- Current links dropped as ambiguous, with the size of each conflict.
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
), cur AS (
  SELECT DISTINCT r.MVIPersonICN, r.MVITreatingFacilityInstitutionSID AS MVIInstitutionSID,
         r.TreatingFacilityPersonIdentifier, r.CorrelationModifiedDateTime AS Last_Modified
  FROM ranked r
  WHERE r.rnk = 1
    AND (r.ActiveMergedIdentifierCode = 'A' OR r.ActiveMergedIdentifierCode IS NULL)
    AND r.OpCode IN ('I', 'U')
    AND r.MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
), counted AS (
  SELECT c.MVIPersonICN, c.MVIInstitutionSID, c.TreatingFacilityPersonIdentifier,
         (SELECT count(*) FROM cur x WHERE x.MVIPersonICN = c.MVIPersonICN
             AND x.MVIInstitutionSID = c.MVIInstitutionSID) AS pc,
         (SELECT count(*) FROM cur x
           WHERE x.TreatingFacilityPersonIdentifier = c.TreatingFacilityPersonIdentifier
             AND x.MVIInstitutionSID = c.MVIInstitutionSID) AS lc
  FROM cur c
)
SELECT MVIPersonICN, MVIInstitutionSID, TreatingFacilityPersonIdentifier,
       CASE WHEN MVIPersonICN IS NULL THEN NULL ELSE pc END::BIGINT AS person_link_count,
       CASE WHEN TreatingFacilityPersonIdentifier IS NULL THEN NULL ELSE lc END::BIGINT AS local_id_link_count
FROM counted
WHERE pc > 1 OR lc > 1
