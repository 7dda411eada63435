-- Every newest event per (caregiver, veteran) short id.
SELECT Id, CG_ICN, Veteran_ICN, CreatedDate FROM (
  SELECT Id, substr(Caregiver_ICN__c, 1, 10) AS CG_ICN, substr(Veteran_ICN__c, 1, 10) AS Veteran_ICN, CreatedDate,
         RANK() OVER (PARTITION BY substr(Caregiver_ICN__c, 1, 10), substr(Veteran_ICN__c, 1, 10)
                      ORDER BY CreatedDate DESC NULLS LAST) AS rnk
  FROM caregiver_events) WHERE rnk = 1
