-- Monthly versions and persons per source and operation, repeated rows once.
SELECT MVITreatingFacilityInstitutionSID, CAST(date_trunc('month', CorrelationModifiedDateTime) AS DATE) AS month,
       OpCode, count(*)::BIGINT AS versions, count(DISTINCT MVIPersonICN)::BIGINT AS persons
FROM (SELECT DISTINCT * FROM person_site_links) GROUP BY ALL
