-- Every link row with its source code.
SELECT p.MVIPersonICN, p.MVITreatingFacilityInstitutionSID, p.TreatingFacilityPersonIdentifier, i.InstitutionCode
FROM person_site_links p LEFT JOIN institutions i ON p.MVITreatingFacilityInstitutionSID = i.MVIInstitutionSID
