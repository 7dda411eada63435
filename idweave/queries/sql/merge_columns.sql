-- The stored crosswalk with only the EDIPI slot updated from new link files.
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
  WHERE source_file IN (SELECT path FROM landing_files WHERE folder = 'link_log'
    AND modificationTime > (SELECT max(modification_time) FROM run_history WHERE job = 'crosswalk'))
), cur AS (
  SELECT DISTINCT r.MVIPersonICN, i.InstitutionCode,
         r.MVITreatingFacilityInstitutionSID AS MVIInstitutionSID,
         r.TreatingFacilityPersonIdentifier
  FROM ranked r
  LEFT JOIN institutions i ON r.MVITreatingFacilityInstitutionSID = i.MVIInstitutionSID
  WHERE r.rnk = 1
    AND (r.ActiveMergedIdentifierCode = 'A' OR r.ActiveMergedIdentifierCode IS NULL)
    AND r.OpCode IN ('I', 'U')
    AND r.MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
), unamb AS (
  SELECT c.* FROM cur c
  WHERE (c.MVIPersonICN IS NULL OR (SELECT count(*) FROM cur x
          WHERE x.MVIPersonICN = c.MVIPersonICN AND x.MVIInstitutionSID = c.MVIInstitutionSID) = 1)
    AND (c.TreatingFacilityPersonIdentifier IS NULL OR (SELECT count(*) FROM cur x
          WHERE x.TreatingFacilityPersonIdentifier = c.TreatingFacilityPersonIdentifier
            AND x.MVIInstitutionSID = c.MVIInstitutionSID) = 1)
)
, bp AS (
  SELECT MVIPersonICN, max(TreatingFacilityPersonIdentifier) AS v_e
  FROM unamb WHERE MVIPersonICN IS NOT NULL AND InstitutionCode = '200DOD' GROUP BY 1
)
SELECT s.MVIPersonICN, s.participant_id,
       CASE WHEN bp.MVIPersonICN IS NOT NULL THEN bp.v_e ELSE s.edipi END AS edipi, s.va_profile_id
FROM identity_crosswalk s LEFT JOIN bp ON s.MVIPersonICN = bp.MVIPersonICN
UNION ALL
SELECT MVIPersonICN, NULL, v_e, NULL FROM bp
WHERE MVIPersonICN NOT IN (SELECT MVIPersonICN FROM identity_crosswalk WHERE MVIPersonICN IS NOT NULL)
UNION ALL
SELECT NULL, NULL, TreatingFacilityPersonIdentifier, NULL FROM unamb
WHERE MVIPersonICN IS NULL AND InstitutionCode = '200DOD'
