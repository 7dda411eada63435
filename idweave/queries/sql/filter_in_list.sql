-- Link rows of the crosswalk sources with insert or update operations.
SELECT * FROM person_site_links
WHERE MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722) AND OpCode IN ('I', 'U')
