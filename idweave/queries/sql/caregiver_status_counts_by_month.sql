-- Monthly distinct caregiver events by status and applicant type.
SELECT CAST(date_trunc('month', CreatedDate) AS DATE) AS month, Caregiver_Status__c, Applicant_Type__c,
       count(*)::BIGINT AS events, count(DISTINCT substr(Caregiver_ICN__c, 1, 10))::BIGINT AS caregivers
FROM (SELECT DISTINCT * FROM caregiver_events) GROUP BY ALL
