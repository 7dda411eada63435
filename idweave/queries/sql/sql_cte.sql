-- Current links and persons of each source, beside the links of all sources.
WITH newest AS (
  SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID AS source, TreatingFacilityPersonIdentifier,
         ActiveMergedIdentifierCode AS code, OpCode,
         RANK() OVER (PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID,
                                   TreatingFacilityPersonIdentifier
                      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS nth
  FROM person_site_links
  WHERE MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
), links AS (
  SELECT DISTINCT source, MVIPersonICN, TreatingFacilityPersonIdentifier
  FROM newest
  WHERE nth = 1 AND coalesce(code, 'A') = 'A' AND OpCode IN ('I', 'U')
)
SELECT any_value(i.InstitutionCode) AS InstitutionCode, count(*) AS links,
       count(DISTINCT l.MVIPersonICN) AS persons, (SELECT count(*) FROM links) AS all_links
FROM links l LEFT JOIN institutions i ON i.MVIInstitutionSID = l.source
GROUP BY l.source
