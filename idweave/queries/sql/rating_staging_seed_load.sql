-- Seeded rating table: participants with crosswalk ids, padded percentage and flag.
WITH
xws AS (
  SELECT CASE WHEN regexp_full_match(trim(participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(participant_id::VARCHAR) AS BIGINT) END AS pid, edipi, MVIPersonICN FROM identity_crosswalk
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
)
SELECT * FROM seeded
