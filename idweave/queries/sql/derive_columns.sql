-- Events with short ids, batch code and typed placeholders.
SELECT Id, substr(Caregiver_ICN__c, 1, 10) AS CG_ICN, substr(Veteran_ICN__c, 1, 10) AS Veteran_ICN,
       'CG' AS Batch_CD, CAST(NULL AS INTEGER) AS SC_Combined_Disability_Percentage,
       CAST(NULL AS VARCHAR) AS PT_Indicator
FROM caregiver_events
