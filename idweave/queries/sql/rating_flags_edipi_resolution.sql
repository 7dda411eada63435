-- Flag rows' EDIPI resolved through unambiguous defense-source links.
WITH unamb AS (
  WITH ranked AS (
    SELECT *, RANK() OVER (
        PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
        ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
    FROM person_site_links
  ), cur AS (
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
  ), dup_person AS (
    SELECT MVIPersonICN, MVIInstitutionSID FROM cur
    GROUP BY ALL HAVING count(*) > 1
  ), dup_local AS (
    SELECT MVIInstitutionSID, TreatingFacilityPersonIdentifier FROM cur
    GROUP BY ALL HAVING count(*) > 1
  )
  SELECT c.* FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM dup_person d
                    WHERE d.MVIPersonICN = c.MVIPersonICN AND d.MVIInstitutionSID = c.MVIInstitutionSID)
    AND NOT EXISTS (SELECT 1 FROM dup_local d
                    WHERE d.TreatingFacilityPersonIdentifier = c.TreatingFacilityPersonIdentifier
                      AND d.MVIInstitutionSID = c.MVIInstitutionSID)
)
SELECT f.EDI_PI, f.PARTICIPANT_ID, u.MVIPersonICN AS resolved_icn,
       (u.MVIPersonICN = f.ICN) AS agrees
FROM rating_flags f
LEFT JOIN (SELECT * FROM unamb WHERE InstitutionCode = '200DOD') u
  ON u.TreatingFacilityPersonIdentifier = f.EDI_PI
