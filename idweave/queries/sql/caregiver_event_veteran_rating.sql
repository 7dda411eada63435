-- Caregiver events with the veteran's rating in force on the day.
WITH days AS (
  SELECT PTCPNT_ID, try_strptime(DSBL_DTR_DT::VARCHAR, '%Y%m%d')::DATE AS day,
         min(CMBNED_DEGREE_DSBLTY) AS pct, min(DSBL_TYP_CD) AS typ,
         count(DISTINCT (CMBNED_DEGREE_DSBLTY, DSBL_TYP_CD)) AS ratings
  FROM rating_updates WHERE PTCPNT_ID IS NOT NULL AND length(DSBL_DTR_DT::VARCHAR) = 8
  GROUP BY ALL HAVING day IS NOT NULL AND ratings = 1
), marked AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY PTCPNT_ID ORDER BY day) AS period
  FROM (SELECT *, row_number() OVER w = 1 OR (pct, typ) IS DISTINCT FROM (lag(pct) OVER w, lag(typ) OVER w) AS fresh
        FROM days WINDOW w AS (PARTITION BY PTCPNT_ID ORDER BY day))
), periods AS (
  SELECT PTCPNT_ID, min(day) AS valid_from, any_value(pct) AS pct, any_value(typ) AS typ, count(*) AS decisions
  FROM marked GROUP BY PTCPNT_ID, period
), history AS (
SELECT PTCPNT_ID, valid_from,
       (lead(valid_from) OVER (PARTITION BY PTCPNT_ID ORDER BY valid_from) - 1)::DATE AS valid_to,
       pct AS CMBNED_DEGREE_DSBLTY, typ AS DSBL_TYP_CD, decisions::BIGINT AS decisions
FROM periods
), events AS (
  SELECT Id, left(Caregiver_ICN__c, 10) AS CG_ICN, left(Veteran_ICN__c, 10) AS Veteran_ICN,
         Caregiver_Status__c, CreatedDate::DATE AS event_date
  FROM (SELECT DISTINCT * FROM caregiver_events)
), held AS (
  SELECT DISTINCT x.MVIPersonICN AS veteran, h.*
  FROM identity_crosswalk x JOIN history h ON regexp_full_match(trim(x.participant_id), '[0-9]+')
   AND TRY_CAST(trim(x.participant_id) AS BIGINT) = h.PTCPNT_ID
)
SELECT e.*, h.PTCPNT_ID, h.valid_from, h.CMBNED_DEGREE_DSBLTY, h.DSBL_TYP_CD
FROM events e LEFT JOIN held h ON h.veteran = e.Veteran_ICN AND h.valid_from <= e.event_date
 AND (h.valid_to IS NULL OR h.valid_to >= e.event_date)
