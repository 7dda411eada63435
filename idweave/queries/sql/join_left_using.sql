-- Cohort persons with their crosswalk rows.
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
, per_person AS (SELECT MVIPersonICN, count(*) AS cohort_links FROM cohort GROUP BY 1)
SELECT p.MVIPersonICN, p.cohort_links::BIGINT AS cohort_links, x.participant_id, x.edipi, x.va_profile_id
FROM per_person p LEFT JOIN identity_crosswalk x ON p.MVIPersonICN = x.MVIPersonICN
