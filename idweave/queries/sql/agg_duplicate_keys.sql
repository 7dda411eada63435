-- (person, source) keys of current links on more than one row.
WITH cur AS (
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
)
SELECT DISTINCT r.MVIPersonICN, i.InstitutionCode,
       r.MVITreatingFacilityInstitutionSID AS MVIInstitutionSID,
       r.TreatingFacilityPersonIdentifier,
       r.CorrelationModifiedDateTime AS Last_Modified
FROM ranked r
LEFT JOIN institutions i ON r.MVITreatingFacilityInstitutionSID = i.MVIInstitutionSID
WHERE r.rnk = 1
  AND (r.ActiveMergedIdentifierCode = 'A' OR r.ActiveMergedIdentifierCode IS NULL)
  AND r.OpCode IN ('I', 'U')
  AND r.MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
)
SELECT MVIPersonICN, MVIInstitutionSID, count(*)::BIGINT AS count FROM cur GROUP BY 1, 2 HAVING count(*) > 1
