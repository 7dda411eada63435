-- Latest ingestion per (EDIPI, person) of active defense-source links.
SELECT EDIPI, MVIPersonICN, max(calc_IngestionTimestamp) AS IngestionTimeStamp
FROM person_site_links
WHERE MVITreatingFacilityInstitutionSID = 5667
  AND (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL)
GROUP BY 1, 2
