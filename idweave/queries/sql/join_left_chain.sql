-- Seed participants with every matching crosswalk row and flag row.
SELECT s.PTCPNT_VET_ID, x.edipi, x.MVIPersonICN, f.COMBND_DEGREE_PCT, f.PT_35_FLAG
FROM rating_seed s
LEFT JOIN identity_crosswalk x ON s.PTCPNT_VET_ID = CASE WHEN regexp_full_match(trim(x.participant_id::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(x.participant_id::VARCHAR) AS BIGINT) END
LEFT JOIN rating_flags f ON s.PTCPNT_VET_ID = CASE WHEN regexp_full_match(trim(f.PARTICIPANT_ID::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(f.PARTICIPANT_ID::VARCHAR) AS BIGINT) END
