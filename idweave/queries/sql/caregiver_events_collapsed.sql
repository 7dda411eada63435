-- Newest eligible primary-caregiver event per caregiver and veteran, copies counted.
WITH ev AS (
  SELECT substr(Caregiver_ICN__c, 1, 10) AS CG_ICN, substr(Veteran_ICN__c, 1, 10) AS Veteran_ICN,
         Caregiver_Status__c AS Status, Dispositioned_Date__c AS Status_Begin_Date,
         Benefits_End_Date__c AS Status_Termination_Date, CreatedDate AS Event_Created_Date
  FROM caregiver_events
  WHERE Applicant_Type__c = 'Primary Caregiver'
    AND (Caregiver_Status__c IN ('Approved', 'Pending Revocation/Discharge')
         OR Benefits_End_Date__c IS NULL OR Benefits_End_Date__c >= DATE '2024-02-01')
), newest AS (
  SELECT * EXCLUDE (rnk) FROM (
    SELECT *, RANK() OVER (PARTITION BY CG_ICN, Veteran_ICN ORDER BY Event_Created_Date DESC NULLS LAST) AS rnk
    FROM ev) WHERE rnk = 1
)
SELECT *, count(*)::BIGINT AS count FROM newest GROUP BY ALL
