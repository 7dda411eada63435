-- Cohort persons missing from the rating table, with their crosswalk ids.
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
SELECT c.MVIPersonICN, count(*)::BIGINT AS cohort_links,
       (SELECT max(participant_id) FROM identity_crosswalk x WHERE x.MVIPersonICN = c.MVIPersonICN) AS participant_id,
       (SELECT max(edipi) FROM identity_crosswalk x WHERE x.MVIPersonICN = c.MVIPersonICN) AS edipi,
       (SELECT max(va_profile_id) FROM identity_crosswalk x WHERE x.MVIPersonICN = c.MVIPersonICN) AS va_profile_id
FROM cohort c
WHERE c.MVIPersonICN IS NOT NULL
  AND c.MVIPersonICN NOT IN (SELECT ICN FROM rating_staging WHERE ICN IS NOT NULL)
GROUP BY c.MVIPersonICN
