-- Rating table with EDIPIs as the current links give them.
WITH versions AS (
  SELECT *, max(CorrelationModifiedDateTime) OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier) AS newest
  FROM person_site_links WHERE MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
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
), owner AS (
  SELECT p, max(lid) AS e FROM slots
  WHERE p IS NOT NULL AND lid IS NOT NULL AND code = '200DOD' AND NOT ambiguous GROUP BY p
)
SELECT CASE WHEN s.ICN IS NULL THEN s.edipi
            WHEN mine.e IS NOT NULL THEN mine.e
            WHEN his.p IS NULL OR his.p = s.ICN THEN s.edipi END AS edipi,
       CASE WHEN s.ICN IS NULL THEN his.p ELSE s.ICN END AS ICN, s.* EXCLUDE (edipi, ICN)
FROM rating_staging s
LEFT JOIN owner mine ON mine.p = s.ICN
LEFT JOIN owner his ON his.e = s.edipi
