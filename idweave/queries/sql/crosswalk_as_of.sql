-- Crosswalk rebuilt from the link rows loaded up to 2023-12-01 00:00 UTC.
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
  WHERE calc_IngestionTimestamp <= TIMESTAMPTZ '2023-12-01 00:00:00+00'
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
SELECT * FROM xw
