-- Participants listed more than once in the flag extract.
SELECT CASE WHEN regexp_full_match(trim(PARTICIPANT_ID::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(PARTICIPANT_ID::VARCHAR) AS BIGINT) END AS participant, count(*)::BIGINT AS flag_rows,
       count(DISTINCT COMBND_DEGREE_PCT)::BIGINT AS distinct_percentages,
       count(DISTINCT PT_35_FLAG)::BIGINT AS distinct_flags
FROM rating_flags WHERE CASE WHEN regexp_full_match(trim(PARTICIPANT_ID::VARCHAR), '[0-9]+') THEN TRY_CAST(trim(PARTICIPANT_ID::VARCHAR) AS BIGINT) END IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
