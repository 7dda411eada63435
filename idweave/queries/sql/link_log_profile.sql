-- NULL and distinct counts and greatest text length per link-log column.
WITH p AS (SELECT * FROM person_site_links)
SELECT 'MVIPersonICN' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE MVIPersonICN IS NULL)::BIGINT AS nulls, count(DISTINCT MVIPersonICN)::BIGINT AS distinct_values, max(length(MVIPersonICN))::INTEGER AS max_length FROM p
UNION ALL
SELECT 'MVITreatingFacilityInstitutionSID' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE MVITreatingFacilityInstitutionSID IS NULL)::BIGINT AS nulls, count(DISTINCT MVITreatingFacilityInstitutionSID)::BIGINT AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM p
UNION ALL
SELECT 'TreatingFacilityPersonIdentifier' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE TreatingFacilityPersonIdentifier IS NULL)::BIGINT AS nulls, count(DISTINCT TreatingFacilityPersonIdentifier)::BIGINT AS distinct_values, max(length(TreatingFacilityPersonIdentifier))::INTEGER AS max_length FROM p
UNION ALL
SELECT 'EDIPI' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE EDIPI IS NULL)::BIGINT AS nulls, count(DISTINCT EDIPI)::BIGINT AS distinct_values, max(length(EDIPI))::INTEGER AS max_length FROM p
UNION ALL
SELECT 'ActiveMergedIdentifierCode' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE ActiveMergedIdentifierCode IS NULL)::BIGINT AS nulls, count(DISTINCT ActiveMergedIdentifierCode)::BIGINT AS distinct_values, max(length(ActiveMergedIdentifierCode))::INTEGER AS max_length FROM p
UNION ALL
SELECT 'OpCode' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE OpCode IS NULL)::BIGINT AS nulls, count(DISTINCT OpCode)::BIGINT AS distinct_values, max(length(OpCode))::INTEGER AS max_length FROM p
UNION ALL
SELECT 'CorrelationModifiedDateTime' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE CorrelationModifiedDateTime IS NULL)::BIGINT AS nulls, count(DISTINCT CorrelationModifiedDateTime)::BIGINT AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM p
UNION ALL
SELECT 'calc_IngestionTimestamp' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE calc_IngestionTimestamp IS NULL)::BIGINT AS nulls, count(DISTINCT calc_IngestionTimestamp)::BIGINT AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM p
UNION ALL
SELECT 'POWFlag' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE POWFlag IS NULL)::BIGINT AS nulls, count(DISTINCT POWFlag)::BIGINT AS distinct_values, max(length(POWFlag))::INTEGER AS max_length FROM p
UNION ALL
SELECT 'source_file' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE source_file IS NULL)::BIGINT AS nulls, count(DISTINCT source_file)::BIGINT AS distinct_values, max(length(source_file))::INTEGER AS max_length FROM p
