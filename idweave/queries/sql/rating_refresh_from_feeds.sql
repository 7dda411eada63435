-- Rating table seeded and updated with a crosswalk rebuilt from all links.
WITH versions AS (
  SELECT *, max(CorrelationModifiedDateTime) OVER (
      PARTITION BY MVIPersonICN, MVITreatingFacilityInstitutionSID, TreatingFacilityPersonIdentifier) AS newest
  FROM person_site_links WHERE MVITreatingFacilityInstitutionSID IN (5667, 6061, 6722)
), cur AS (
  SELECT DISTINCT MVIPersonICN AS p, MVITreatingFacilityInstitutionSID AS sid, TreatingFacilityPersonIdentifier AS lid
  FROM versions
  WHERE CorrelationModifiedDateTime IS NOT DISTINCT FROM newest AND OpCode IN ('I', 'U')
    AND coalesce(ActiveMergedIdentifierCode, 'A') = 'A'
), slots AS (
  SELECT c.p, c.lid, i.InstitutionCode AS code,
         count(*) OVER (PARTITION BY c.p, c.sid) > 1
         OR (c.lid IS NOT NULL AND count(*) OVER (PARTITION BY c.sid, c.lid) > 1) AS ambiguous
  FROM cur c LEFT JOIN institutions i ON i.MVIInstitutionSID = c.sid
), fresh AS (
  SELECT p AS MVIPersonICN, max(lid) FILTER (WHERE code = '200CORP' AND NOT ambiguous AND p IS NOT NULL) AS participant_id,
         max(lid) FILTER (WHERE code = '200DOD' AND NOT ambiguous AND p IS NOT NULL) AS edipi
  FROM slots GROUP BY p
), xws AS (
  SELECT CASE WHEN regexp_full_match(trim(participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(participant_id::VARCHAR) AS BIGINT) END AS pid, edipi, MVIPersonICN FROM fresh
), fl AS (
  SELECT CASE WHEN regexp_full_match(trim(PARTICIPANT_ID::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(PARTICIPANT_ID::VARCHAR) AS BIGINT) END AS pid, COMBND_DEGREE_PCT, PT_35_FLAG FROM rating_flags
), seeded AS (
  SELECT x.edipi, x.MVIPersonICN AS ICN, 'SCD' AS Batch_CD,
         substr(lpad(f.COMBND_DEGREE_PCT::VARCHAR, 3, '0'), 1, 3) AS SC_Combined_Disability_Percentage,
         f.PT_35_FLAG AS PT_Indicator, CAST(NULL AS VARCHAR) AS Individual_Unemployability,
         CAST(NULL AS VARCHAR) AS Status_Begin_Date, CAST(NULL AS VARCHAR) AS Status_Last_Update,
         CAST(NULL AS VARCHAR) AS Status_Termination_Date,
         TIMESTAMPTZ '2023-11-29 00:00:00+00' AS SDP_Event_Created_Timestamp
  FROM rating_seed s
  LEFT JOIN xws x ON s.PTCPNT_VET_ID = x.pid
  LEFT JOIN fl f ON s.PTCPNT_VET_ID = f.pid
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY PTCPNT_ID ORDER BY DSBL_DTR_DT DESC NULLS LAST) AS rnk
  FROM rating_updates
), newest AS (SELECT * FROM ranked WHERE rnk = 1
), untied AS (
  SELECT * FROM newest n
  WHERE n.PTCPNT_ID IS NULL OR (SELECT count(*) FROM newest m WHERE m.PTCPNT_ID = n.PTCPNT_ID) = 1
), xw AS (
  SELECT CASE WHEN regexp_full_match(trim(participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(participant_id::VARCHAR) AS BIGINT) END AS pid, edipi, MVIPersonICN, participant_id FROM fresh
), source AS (
  SELECT x.edipi, x.MVIPersonICN AS ICN, x.participant_id, 'SCD' AS Batch_CD,
         substr(lpad(u.CMBNED_DEGREE_DSBLTY::VARCHAR, 3, '0'), 1, 3) AS SC_Combined_Disability_Percentage,
         u.DSBL_TYP_CD AS PT_Indicator, CAST(NULL AS VARCHAR) AS Individual_Unemployability,
         CAST(NULL AS VARCHAR) AS Status_Begin_Date, u.DSBL_DTR_DT::VARCHAR AS Status_Last_Update,
         CAST(NULL AS VARCHAR) AS Status_Termination_Date,
         TIMESTAMPTZ '2023-12-31 00:00:00+00' AS SDP_Event_Created_Timestamp
  FROM untied u LEFT JOIN xw x ON u.PTCPNT_ID = x.pid
)
, src AS (SELECT * EXCLUDE (participant_id) FROM source)
, tkeys AS (SELECT edipi, count(*) AS t_rows FROM seeded WHERE edipi IS NOT NULL GROUP BY edipi)
SELECT t.* FROM seeded t WHERE t.edipi IS NULL OR t.edipi NOT IN (SELECT edipi FROM src WHERE edipi IS NOT NULL)
UNION ALL
SELECT s.* FROM src s JOIN tkeys k ON s.edipi = k.edipi, range(k.t_rows) r
UNION ALL
SELECT s.* FROM src s WHERE s.edipi IS NULL OR s.edipi NOT IN (SELECT edipi FROM tkeys)
