-- Each link version with its rank, newest first within its link.
SELECT MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier,
       CorrelationModifiedDateTime, OpCode,
       RANK() OVER (PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
                    ORDER BY CorrelationModifiedDateTime DESC NULLS LAST)::BIGINT AS rank
FROM person_site_links
