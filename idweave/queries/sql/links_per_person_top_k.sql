-- The 100 persons with the most current links.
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
), counts AS (
  SELECT MVIPersonICN, count(*)::BIGINT AS current_links, count(DISTINCT MVIInstitutionSID)::BIGINT AS sources
  FROM cur WHERE MVIPersonICN IS NOT NULL GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY current_links DESC, MVIPersonICN ASC) AS INTEGER) AS rank
FROM counts ORDER BY current_links DESC, MVIPersonICN ASC LIMIT 100
