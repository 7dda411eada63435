-- Caregiver ledger after one run on 2024-02-01.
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
files AS (
  SELECT path FROM landing_files
  WHERE folder = 'caregiver' AND contains(path, 'csv') AND modificationTime > (SELECT max(modification_time) FROM run_history WHERE job = 'caregiver_status')
), ev AS (
  SELECT substr(Caregiver_ICN__c, 1, 10) AS CG_ICN, substr(Veteran_ICN__c, 1, 10) AS Veteran_ICN,
         Caregiver_Status__c AS Status, Dispositioned_Date__c AS Status_Begin_Date,
         Benefits_End_Date__c AS Status_Termination_Date, CreatedDate AS Event_Created_Date
  FROM caregiver_events
  WHERE source_file IN (SELECT path FROM files)
    AND Applicant_Type__c = 'Primary Caregiver'
    AND (Caregiver_Status__c IN ('Approved', 'Pending Revocation/Discharge')
         OR Benefits_End_Date__c IS NULL OR Benefits_End_Date__c >= DATE '2024-02-01')
), newest AS (
  SELECT * EXCLUDE (rnk) FROM (
    SELECT *, RANK() OVER (PARTITION BY CG_ICN, Veteran_ICN ORDER BY Event_Created_Date DESC NULLS LAST) AS rnk
    FROM ev) WHERE rnk = 1
), collapsed AS (
  SELECT *, count(*) AS cnt FROM newest GROUP BY ALL
), with_edipi AS (
  SELECT o.EDIPI, c.CG_ICN AS ICN, c.Status, c.Status_Begin_Date, c.Status_Termination_Date,
         c.Event_Created_Date,
         RANK() OVER (PARTITION BY o.EDIPI, c.CG_ICN ORDER BY c.Event_Created_Date DESC NULLS LAST) AS rnk
  FROM collapsed c JOIN owners o ON c.CG_ICN = o.MVIPersonICN
), source AS (
  SELECT EDIPI, ICN, 'CG' AS Batch_CD, CAST(NULL AS INTEGER) AS SC_Combined_Disability_Percentage,
         CAST(NULL AS VARCHAR) AS PT_Indicator, CAST(NULL AS VARCHAR) AS Individual_Unemployability,
         Status_Begin_Date, CAST(NULL AS VARCHAR) AS Status_Last_Update, Status_Termination_Date,
         Status, Event_Created_Date AS SDP_Event_Created_Timestamp
  FROM with_edipi WHERE rnk = 1
)
, newrow AS (
  SELECT DATE '2024-02-01' AS run_date,
         (SELECT max(modificationTime) FROM landing_files WHERE folder = 'caregiver')::BIGINT AS modification_time,
         (SELECT count(*) FROM files)::BIGINT AS number_of_upserts,
         (SELECT count(*) FROM ev)::BIGINT AS upsert_rows,
         (SELECT count(*) FROM collapsed)::BIGINT AS deduped_upsert_rows
)
SELECT run_date, modification_time::BIGINT AS modification_time, number_of_files::BIGINT AS number_of_upserts,
       upsert_rows::BIGINT AS upsert_rows, deduped_upsert_rows::BIGINT AS deduped_upsert_rows
FROM run_history
WHERE job = 'caregiver_status' AND modification_time <> (SELECT modification_time FROM newrow)
UNION ALL SELECT * FROM newrow
