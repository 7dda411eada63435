-- Link-log rows failing a validation rule, one row per rule.
WITH r AS (
  SELECT p.*, p.MVITreatingFacilityInstitutionSID IN (SELECT MVIInstitutionSID FROM institutions) AS known
  FROM person_site_links p
)
SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier, source_file, 'bad person id' AS reason
FROM r WHERE MVIPersonICN IS NULL OR NOT regexp_full_match(MVIPersonICN, '[0-9]{10}')
UNION ALL
SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier, source_file, 'unknown source'
FROM r WHERE MVITreatingFacilityInstitutionSID IS NULL OR NOT known
UNION ALL
SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier, source_file, 'untrimmed local id'
FROM r WHERE regexp_matches(TreatingFacilityPersonIdentifier, '^\s|\s$')
UNION ALL
SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier, source_file, 'long local id'
FROM r WHERE length(TreatingFacilityPersonIdentifier) > 40
UNION ALL
SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier, source_file, 'missing version time'
FROM r WHERE CorrelationModifiedDateTime IS NULL
