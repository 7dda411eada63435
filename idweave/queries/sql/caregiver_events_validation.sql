-- Caregiver event rows failing a validation rule, one row per rule.
SELECT Id, source_file, 'caregiver id form' AS reason FROM caregiver_events
WHERE Caregiver_ICN__c IS NULL OR NOT regexp_full_match(Caregiver_ICN__c, '[0-9]{10}V[0-9]{6}')
UNION ALL
SELECT Id, source_file, 'veteran id form' FROM caregiver_events
WHERE Veteran_ICN__c IS NULL OR NOT regexp_full_match(Veteran_ICN__c, '[0-9]{10}V[0-9]{6}')
UNION ALL
SELECT Id, source_file, 'untrimmed code' FROM caregiver_events
WHERE coalesce(regexp_matches(Applicant_Type__c, '^[\s\xa0]|[\s\xa0]$'), FALSE)
   OR coalesce(regexp_matches(Caregiver_Status__c, '^[\s\xa0]|[\s\xa0]$'), FALSE)
UNION ALL
SELECT Id, source_file, 'missing created date' FROM caregiver_events WHERE CreatedDate IS NULL
