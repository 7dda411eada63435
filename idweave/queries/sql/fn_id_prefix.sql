-- Short caregiver and veteran ids of each event.
SELECT Id, substr(Caregiver_ICN__c, 1, 10) AS CG_ICN, substr(Veteran_ICN__c, 1, 10) AS Veteran_ICN
FROM caregiver_events
