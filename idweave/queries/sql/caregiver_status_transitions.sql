-- Consecutive status pairs within each caregiver case.
WITH r AS (
  SELECT substr(Caregiver_ICN__c, 1, 10) AS cg, substr(Veteran_ICN__c, 1, 10) AS vet,
         Caregiver_Status__c AS s,
         lag(Caregiver_Status__c) OVER w AS prev, row_number() OVER w AS pos
  FROM (SELECT DISTINCT * FROM caregiver_events)
  WHERE CreatedDate IS NOT NULL AND Caregiver_ICN__c IS NOT NULL AND Veteran_ICN__c IS NOT NULL
  WINDOW w AS (PARTITION BY substr(Caregiver_ICN__c, 1, 10), substr(Veteran_ICN__c, 1, 10)
               ORDER BY CreatedDate, LastModifiedDate NULLS FIRST, Id NULLS FIRST, Caregiver_Status__c NULLS FIRST)
)
SELECT prev AS from_status, s AS to_status, count(*)::BIGINT AS pairs FROM r WHERE pos > 1 GROUP BY ALL
