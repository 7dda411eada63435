-- Cohort links whose person is missing from the rating table, under SQL NOT IN and ignoring NULLs.
WITH ranked AS (
  SELECT *, RANK() OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier
      ORDER BY CorrelationModifiedDateTime DESC NULLS LAST) AS rnk
  FROM person_site_links
), cohort AS (
  SELECT * FROM ranked
  WHERE rnk = 1 AND (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL)
    AND OpCode IN ('I', 'U') AND POWFlag = 'Y'
)
, joined AS (
  SELECT c.MVIPersonICN FROM cohort c LEFT JOIN identity_crosswalk x ON c.MVIPersonICN = x.MVIPersonICN
), ign AS (
  SELECT * FROM joined
  WHERE MVIPersonICN IS NOT NULL
    AND MVIPersonICN NOT IN (SELECT ICN FROM rating_staging WHERE ICN IS NOT NULL)
)
SELECT (SELECT count(*) FROM joined WHERE MVIPersonICN NOT IN (SELECT ICN FROM rating_staging))::BIGINT AS links_sql,
       (SELECT count(*) FROM ign)::BIGINT AS links_ignore_nulls,
       (SELECT count(DISTINCT MVIPersonICN) FROM ign)::BIGINT AS people_ignore_nulls
