-- Chosen link-log columns under new names.
SELECT MVIPersonICN AS person, MVITreatingFacilityInstitutionSID AS source,
       TreatingFacilityPersonIdentifier AS local_id
FROM person_site_links
