-- Status of every caregiver case at the end of every month.
WITH e AS (
  SELECT *, left(Caregiver_ICN__c, 10) AS cg, left(Veteran_ICN__c, 10) AS vet FROM caregiver_events
  WHERE CreatedDate IS NOT NULL AND Caregiver_ICN__c IS NOT NULL AND Veteran_ICN__c IS NOT NULL
), months AS (
  SELECT last_day(m::DATE) AS month_end
  FROM range((SELECT date_trunc('month', min(CreatedDate))::TIMESTAMP FROM e),
             (SELECT max(CreatedDate)::TIMESTAMP + INTERVAL 1 MICROSECOND FROM e), INTERVAL 1 MONTH) t(m)
), standing AS (
  SELECT month_end, cg, vet, Caregiver_Status__c, Benefits_End_Date__c FROM months
  JOIN e ON CreatedDate::DATE <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, cg, vet
    ORDER BY CreatedDate DESC, LastModifiedDate DESC NULLS LAST, Id DESC NULLS LAST,
             Caregiver_Status__c DESC NULLS LAST, Benefits_End_Date__c DESC NULLS LAST) = 1
)
SELECT month_end, Caregiver_Status__c, count(*)::BIGINT AS cases, count(DISTINCT cg)::BIGINT AS caregivers,
       count(*) FILTER (WHERE coalesce(Caregiver_Status__c IN ('Approved', 'Pending Revocation/Discharge'), false)
                           OR Benefits_End_Date__c IS NULL OR Benefits_End_Date__c >= month_end)::BIGINT AS eligible
FROM standing GROUP BY ALL
