-- Stored crosswalk with the persons recomputed whom late link files affect.
WITH w AS (SELECT max(modification_time) AS w FROM run_history WHERE job = 'crosswalk'
), early AS (
  SELECT path FROM landing_files, w WHERE folder = 'link_log' AND modificationTime <= w.w
), late AS (
  SELECT path FROM (SELECT *, max(modificationTime) OVER (ORDER BY path
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
                    FROM landing_files WHERE folder = 'link_log')
  WHERE modificationTime < prev_max AND path IN (SELECT path FROM early)
), late_rows AS (SELECT * FROM person_site_links WHERE source_file IN (SELECT path FROM late)
), affected AS (
  SELECT MVIPersonICN AS p FROM late_rows WHERE MVIPersonICN IS NOT NULL
  UNION
  SELECT a.MVIPersonICN FROM person_site_links a JOIN late_rows b
    ON a.MVITreatingFacilityInstitutionSID = b.MVITreatingFacilityInstitutionSID
   AND a.TreatingFacilityPersonIdentifier = b.TreatingFacilityPersonIdentifier
  WHERE a.MVIPersonICN IS NOT NULL
), versions AS (
  SELECT *, max(CorrelationModifiedDateTime) OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier) AS newest
  FROM person_site_links
  WHERE source_file IN (SELECT path FROM early) AND MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
), cur AS (
  SELECT DISTINCT MVIPersonICN AS p, MVITreatingFacilityInstitutionSID AS sid, TreatingFacilityPersonIdentifier AS lid
  FROM versions
  WHERE CorrelationModifiedDateTime IS NOT DISTINCT FROM newest AND OpCode IN ('I', 'U')
    AND coalesce(ActiveMergedIdentifierCode, 'A') = 'A'
), slots AS (
  SELECT c.p, c.lid, i.InstitutionCode AS code,
         count(*) OVER (PARTITION BY c.p, c.sid) > 1
         OR (c.lid IS NOT NULL AND count(*) OVER (PARTITION BY c.sid, c.lid) > 1) AS ambiguous
  FROM cur c LEFT JOIN institutions i ON i.MVIInstitutionSID = c.sid
)
SELECT MVIPersonICN, participant_id, edipi, va_profile_id FROM identity_crosswalk
WHERE MVIPersonICN IS NULL OR MVIPersonICN NOT IN (SELECT p FROM affected)
UNION ALL
SELECT p, max(lid) FILTER (WHERE code = '200CORP' AND NOT ambiguous),
       max(lid) FILTER (WHERE code = '200DOD' AND NOT ambiguous),
       max(lid) FILTER (WHERE code = '200VETS' AND NOT ambiguous)
FROM slots WHERE p IN (SELECT p FROM affected) GROUP BY p
