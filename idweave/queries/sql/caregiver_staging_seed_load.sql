-- Seeded caregiver status table: eligible seed caregivers with their owner EDIPI.
WITH
pairs AS (
  SELECT EDIPI, MVIPersonICN, max(calc_IngestionTimestamp) AS IngestionTimeStamp
  FROM person_site_links
  WHERE MVITreatingFacilityInstitutionSID = 5667
    AND (ActiveMergedIdentifierCode = 'A' OR ActiveMergedIdentifierCode IS NULL)
  GROUP BY EDIPI, MVIPersonICN
), owners AS (
  SELECT EDIPI, MVIPersonICN, IngestionTimeStamp FROM (
    SELECT *, RANK() OVER (PARTITION BY EDIPI ORDER BY IngestionTimeStamp DESC) AS rnk FROM pairs)
  WHERE rnk = 1
)
,
seeded AS (
  SELECT o.EDIPI, substr(s.person_icn, 1, 10) AS ICN, 'CG' AS Batch_CD,
         CAST(NULL AS INTEGER) AS SC_Combined_Disability_Percentage,
         CAST(NULL AS VARCHAR) AS PT_Indicator, CAST(NULL AS VARCHAR) AS Individual_Unemployability,
         CAST(s.dispositioned_date AS DATE) AS Status_Begin_Date,
         CAST(NULL AS VARCHAR) AS Status_Last_Update,
         CAST(s.benefits_end_date AS DATE) AS Status_Termination_Date,
         s.caregiver_status AS Status,
         TIMESTAMPTZ '2023-10-31 00:00:00+00' AS SDP_Event_Created_Timestamp
  FROM caregiver_seed s
  JOIN owners o ON substr(s.person_icn, 1, 10) = o.MVIPersonICN
  WHERE s.caregiver_status IN ('Approved', 'Pending Revocation/Discharge')
     OR s.benefits_end_date IS NULL OR CAST(s.benefits_end_date AS DATE) >= DATE '2024-02-01'
)
SELECT * FROM seeded
