-- Counters of the next rating upsert.
WITH
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY PTCPNT_ID ORDER BY DSBL_DTR_DT DESC NULLS LAST) AS rnk
  FROM rating_updates
), newest AS (SELECT * FROM ranked WHERE rnk = 1
), untied AS (
  SELECT * FROM newest n
  WHERE n.PTCPNT_ID IS NULL OR (SELECT count(*) FROM newest m WHERE m.PTCPNT_ID = n.PTCPNT_ID) = 1
), xw AS (
  SELECT CASE WHEN regexp_full_match(trim(participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(participant_id::VARCHAR) AS BIGINT) END AS pid, edipi, MVIPersonICN, participant_id FROM identity_crosswalk
), source AS (
  SELECT x.edipi, x.MVIPersonICN AS ICN, x.participant_id, 'SCD' AS Batch_CD,
         substr(lpad(u.CMBNED_DEGREE_DSBLTY::VARCHAR, 3, '0'), 1, 3) AS SC_Combined_Disability_Percentage,
         u.DSBL_TYP_CD AS PT_Indicator, CAST(NULL AS VARCHAR) AS Individual_Unemployability,
         CAST(NULL AS VARCHAR) AS Status_Begin_Date, u.DSBL_DTR_DT::VARCHAR AS Status_Last_Update,
         CAST(NULL AS VARCHAR) AS Status_Termination_Date,
         TIMESTAMPTZ '2023-12-31 00:00:00+00' AS SDP_Event_Created_Timestamp
  FROM untied u LEFT JOIN xw x ON u.PTCPNT_ID = x.pid
)
, ties AS (
  SELECT PTCPNT_ID FROM newest WHERE PTCPNT_ID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
), m AS (SELECT count(*) AS n FROM source s WHERE s.edipi IN (SELECT edipi FROM rating_staging))
SELECT (SELECT count(DISTINCT PTCPNT_ID) FROM rating_updates)::BIGINT AS participants,
       (SELECT count(*) FROM ties)::BIGINT AS tied_participants,
       (SELECT count(*) FROM source)::BIGINT AS source_rows,
       (SELECT count(*) FROM source WHERE edipi IS NULL)::BIGINT AS null_key_rows,
       (SELECT n FROM m)::BIGINT AS matched_source_rows,
       (SELECT count(*) FROM rating_staging t WHERE t.edipi IN (SELECT edipi FROM source))::BIGINT AS replaced_target_rows,
       ((SELECT count(*) FROM source) - (SELECT n FROM m))::BIGINT AS inserted_rows
