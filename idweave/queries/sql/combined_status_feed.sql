-- Caregiver status and disability rating of each EDIPI, from its newest rows.
WITH c AS (
  SELECT EDIPI AS e, count(DISTINCT coalesce('=' || Status, '')) > 1 AS c1, min(Status) AS status,
         count(DISTINCT coalesce(Status_Termination_Date::VARCHAR, '')) > 1 AS c2,
         min(Status_Termination_Date) AS ends, max(SDP_Event_Created_Timestamp) AS t
  FROM (SELECT *, rank() OVER (PARTITION BY EDIPI ORDER BY SDP_Event_Created_Timestamp DESC NULLS LAST) AS k
        FROM caregiver_staging WHERE EDIPI IS NOT NULL) WHERE k = 1 GROUP BY 1
), r AS (
  SELECT edipi AS e, count(DISTINCT coalesce('=' || SC_Combined_Disability_Percentage, '')) > 1 AS r1,
         min(SC_Combined_Disability_Percentage) AS pct,
         count(DISTINCT coalesce('=' || PT_Indicator, '')) > 1 AS r2, min(PT_Indicator) AS pt,
         max(SDP_Event_Created_Timestamp) AS t
  FROM (SELECT *, rank() OVER (PARTITION BY edipi ORDER BY SDP_Event_Created_Timestamp DESC NULLS LAST) AS k
        FROM rating_staging WHERE edipi IS NOT NULL) WHERE k = 1 GROUP BY 1
)
SELECT coalesce(c.e, r.e) AS EDIPI, c.e IS NOT NULL AS has_caregiver, r.e IS NOT NULL AS has_rating,
       CASE WHEN NOT c1 THEN status END AS caregiver_status, CASE WHEN NOT c2 THEN ends END AS caregiver_end_date,
       CASE WHEN NOT r1 THEN pct END AS SC_Combined_Disability_Percentage, CASE WHEN NOT r2 THEN pt END AS PT_Indicator,
       greatest(c.t, r.t) AS last_event,
       coalesce(c1, false) OR coalesce(c2, false) OR coalesce(r1, false) OR coalesce(r2, false) AS conflicting
FROM c FULL JOIN r ON c.e = r.e
