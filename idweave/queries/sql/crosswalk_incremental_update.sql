-- Stored crosswalk after applying link-log files newer than the ledger watermark, slot by slot.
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
  SELECT MVIPersonICN,
         bool_or(InstitutionCode = '200CORP') AS has_p,
         max(CASE WHEN InstitutionCode = '200CORP' THEN TreatingFacilityPersonIdentifier END) AS v_p,
         bool_or(InstitutionCode = '200DOD') AS has_e,
         max(CASE WHEN InstitutionCode = '200DOD' THEN TreatingFacilityPersonIdentifier END) AS v_e,
         bool_or(InstitutionCode = '200VETS') AS has_v,
         max(CASE WHEN InstitutionCode = '200VETS' THEN TreatingFacilityPersonIdentifier END) AS v_v
  FROM unamb
  WHERE MVIPersonICN IS NOT NULL AND InstitutionCode IN ('200CORP', '200DOD', '200VETS')
  GROUP BY MVIPersonICN
)
SELECT s.MVIPersonICN,
       CASE WHEN bp.has_p THEN bp.v_p ELSE s.participant_id END AS participant_id,
       CASE WHEN bp.has_e THEN bp.v_e ELSE s.edipi END AS edipi,
       CASE WHEN bp.has_v THEN bp.v_v ELSE s.va_profile_id END AS va_profile_id
FROM identity_crosswalk s LEFT JOIN bp ON s.MVIPersonICN = bp.MVIPersonICN
UNION ALL
SELECT MVIPersonICN,
       CASE WHEN has_p THEN v_p END, CASE WHEN has_e THEN v_e END, CASE WHEN has_v THEN v_v END
FROM bp
WHERE MVIPersonICN NOT IN (SELECT MVIPersonICN FROM identity_crosswalk WHERE MVIPersonICN IS NOT NULL)
UNION ALL
SELECT NULL,
       CASE WHEN InstitutionCode = '200CORP' THEN TreatingFacilityPersonIdentifier END,
       CASE WHEN InstitutionCode = '200DOD' THEN TreatingFacilityPersonIdentifier END,
       CASE WHEN InstitutionCode = '200VETS' THEN TreatingFacilityPersonIdentifier END
FROM unamb
WHERE MVIPersonICN IS NULL AND InstitutionCode IN ('200CORP', '200DOD', '200VETS')
