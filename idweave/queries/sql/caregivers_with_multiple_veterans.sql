-- Caregivers with two or more veterans in primary-caregiver events.
SELECT substr(Caregiver_ICN__c, 1, 10) AS CG_ICN,
       count(DISTINCT substr(Veteran_ICN__c, 1, 10))::BIGINT AS veterans,
       count(*)::BIGINT AS events, max(CreatedDate) AS newest_created
FROM caregiver_events
WHERE Applicant_Type__c = 'Primary Caregiver' AND Caregiver_ICN__c IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT substr(Veteran_ICN__c, 1, 10)) >= 2
