-- Where the stored crosswalk differs from a full rebuild, per person and slot.
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
  WHERE TRUE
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
), xw AS (
  SELECT MVIPersonICN,
       max(local_id) FILTER (WHERE code = '200CORP') AS participant_id,
       max(local_id) FILTER (WHERE code = '200DOD') AS edipi,
       max(local_id) FILTER (WHERE code = '200VETS') AS va_profile_id
FROM (SELECT MVIPersonICN, NULL AS code, NULL AS local_id FROM cur
      UNION ALL
      SELECT MVIPersonICN, InstitutionCode, TreatingFacilityPersonIdentifier FROM unamb
      WHERE MVIPersonICN IS NOT NULL) slots
GROUP BY MVIPersonICN
)
, s AS (SELECT * FROM identity_crosswalk WHERE MVIPersonICN IS NOT NULL)
, r AS (SELECT * FROM xw WHERE MVIPersonICN IS NOT NULL)
, j AS (
  SELECT coalesce(s.MVIPersonICN, r.MVIPersonICN) AS MVIPersonICN,
         s.participant_id AS sp, s.edipi AS se, s.va_profile_id AS sv,
         r.participant_id AS rp, r.edipi AS re, r.va_profile_id AS rv
  FROM s FULL OUTER JOIN r ON s.MVIPersonICN = r.MVIPersonICN
), slots AS (
  SELECT MVIPersonICN, 'participant_id' AS slot, sp AS stored_value, rp AS rebuilt_value FROM j
  UNION ALL SELECT MVIPersonICN, 'edipi', se, re FROM j
  UNION ALL SELECT MVIPersonICN, 'va_profile_id', sv, rv FROM j
)
SELECT MVIPersonICN, slot, stored_value, rebuilt_value,
       CASE WHEN stored_value IS NULL THEN 'missing'
            WHEN rebuilt_value IS NULL THEN 'extra' ELSE 'stale' END AS kind
FROM slots WHERE stored_value IS DISTINCT FROM rebuilt_value
