-- Persons with link versions ingested at or after 2024-01-01 UTC.
SELECT MVIPersonICN,
       count(DISTINCT (MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier))::BIGINT AS changed_links,
       count(*)::BIGINT AS version_rows,
       min(calc_IngestionTimestamp) AS first_ingested, max(calc_IngestionTimestamp) AS last_ingested
FROM person_site_links WHERE calc_IngestionTimestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY MVIPersonICN
