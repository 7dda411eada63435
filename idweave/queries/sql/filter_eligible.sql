-- Caregiver events eligible on 2024-02-01.
SELECT * FROM caregiver_events
WHERE Caregiver_Status__c IN ('Approved', 'Pending Revocation/Discharge')
   OR Benefits_End_Date__c IS NULL OR Benefits_End_Date__c >= DATE '2024-02-01'
